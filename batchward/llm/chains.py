"""The forward-backward algorithm, vectorized over many label chains.

The chains are concatenated into one array with a row per label. That array is split into equal
lanes that are processed in parallel, so a very long chain takes no more steps than a short one.
"""

import numpy as np

_LANE_LENGTH = 256
_CONVERGENCE_TOLERANCE = 1e-5


def forward_backward(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts.

    ``potentials`` (labels x positions) and ``transitions`` (source x target) are positive factors.
    ``is_start`` is true at the first position of every chain.
    """
    forward = _propagate_messages(potentials, is_start, transitions.T) * potentials
    backward = _propagate_messages(
        potentials[:, ::-1], np.roll(is_start, -1)[::-1], transitions
    )[:, ::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)

    left = forward[:, :-1]
    right = (backward * potentials)[:, 1:]
    weight = ~is_start[1:] / (left * (transitions @ right)).sum(axis=0)
    return marginals, transitions * ((left * weight) @ right.T)


def _propagate_messages(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized message into each position from earlier positions in its chain.

    Each lane starts from a uniform message and is recomputed whenever the previous lane's output
    changes. Chains mix quickly, so one extra pass is usually enough.
    """
    n_labels, n_positions = potentials.shape
    n_lanes = n_positions // _LANE_LENGTH + 1
    padding = n_lanes * _LANE_LENGTH - n_positions
    factors = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    factors = np.ascontiguousarray(
        factors.reshape(n_labels, n_lanes, -1).transpose(2, 0, 1)
    )
    start_mask = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(n_lanes, -1).T
    )

    messages = np.ones((_LANE_LENGTH + 1, n_labels, n_lanes), potentials.dtype)
    for iteration in range(n_lanes):
        for pos in range(_LANE_LENGTH):
            messages[pos][:, start_mask[pos]] = 1
            belief = messages[pos] * factors[pos]
            outgoing = transitions @ (belief / belief.sum(axis=0))
            if iteration and pos + 1 < _LANE_LENGTH:
                outgoing[:, start_mask[pos + 1]] = 1
                if _has_converged(outgoing, messages[pos + 1]):
                    break
            messages[pos + 1] = outgoing
        lane_inputs = np.where(start_mask[0], 1, np.roll(messages[-1], 1, axis=1))
        if _has_converged(lane_inputs, messages[0]):
            break
        messages[0] = lane_inputs
    return messages[:-1].transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]


def _has_converged(new: np.ndarray, old: np.ndarray) -> bool:
    return bool((np.abs(new - old) <= _CONVERGENCE_TOLERANCE * old).all())
