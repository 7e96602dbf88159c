"""Models for anomaly detection, root cause clustering and repair success prediction."""
