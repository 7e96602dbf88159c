"""DuckDB SQL equivalents of the queries in ``repairs``."""

FINITE_TOTAL = "CASE WHEN isfinite(order_total) THEN order_total END"
_ALL_EQUAL = f"min({FINITE_TOTAL}) = max({FINITE_TOTAL})"
TOTAL_MEAN = f"if({_ALL_EQUAL}, min({FINITE_TOTAL}), avg({FINITE_TOTAL}))"
TOTAL_STDDEV = f"if({_ALL_EQUAL}, 0, stddev_pop({FINITE_TOTAL}))"

_TOTAL_IS_GAP = "(order_total IS NULL OR isnan(order_total))"
_TOTAL_IS_USUAL = (
    "coalesce(isfinite(order_total)"
    " AND abs(order_total - batch_mean) <= 3 * batch_stddev * (1 + 1e-9), false)"
)


def _with_moments_sql(table: str) -> str:
    return f"""
    SELECT * FROM {table} JOIN (
        SELECT batch_id, {TOTAL_MEAN} AS batch_mean, {TOTAL_STDDEV} AS batch_stddev
        FROM {table} GROUP BY 1
    ) USING (batch_id)
    """


def _modes_sql(name: str, value: str, table: str = "landed_orders") -> str:
    return f"""
    SELECT batch_id, {value} AS {name} FROM {table} WHERE {value} IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, {name}) = 1
    """


def validate_requests_sql(table: str) -> str:
    """Build SQL that adds request status and options to rows with ``fix`` and ``input_path``."""
    return f"""
    SELECT *,
           CASE fix.fix_type
               WHEN 'fill_nulls' THEN coalesce(fix.strategy, 'mean')
               WHEN 'remove_negatives' THEN coalesce(fix.negative_action, 'remove')
               WHEN 'deduplicate' THEN coalesce(fix.keep_which, 'first')
               WHEN 'filter_outliers' THEN coalesce(fix.outlier_method, 'iqr') END AS variant,
           fix.fix_type || '_' || variant AS repair,
           CASE WHEN fix.fix_type = 'filter_outliers'
                THEN coalesce(fix.threshold, if(variant = 'iqr', 1.5, 3)) END AS threshold,
           CASE
               WHEN variant IS NULL THEN 'unknown_type'
               WHEN if(fix.fix_type = 'deduplicate',
                       len(fix.key_columns) > 0
                           AND list_count(fix.key_columns) = len(fix.key_columns)
                           AND list_has_all(
                               ['row_id', 'batch_id', 'order_id', 'customer_id', 'order_total',
                                'order_date', 'item_count', 'payment_method', 'shipping_fee',
                                'ship_date', 'note'], fix.key_columns),
                       fix.column_name IN ('order_total', 'item_count')) IS NOT TRUE
                   THEN 'bad_column'
               WHEN NOT regexp_full_match(repair,
                       'fill_nulls_(mean|median|mode|constant)|deduplicate_(first|last)|'
                       || 'remove_negatives_(remove|absolute|zero)|filter_outliers_(iqr|zscore)')
                   OR threshold < 0 OR NOT isfinite(threshold)
                   OR variant = 'constant' AND (isfinite(fix.fill_value) AND (
                       fix.column_name = 'order_total'
                       OR fix.fill_value BETWEEN -2147483648 AND 2147483647)) IS NOT TRUE
                   THEN 'bad_option'
               WHEN input_path IS NULL THEN 'unknown_batch'
               WHEN NOT contains(input_path, '/raw/') THEN 'same_path'
               ELSE 'ok' END AS status
    FROM {table}
    """


FILL_NULLS_MEAN = f"""
SELECT row_id, batch_id, if(total_filled, batch_mean, order_total) AS order_total,
       coalesce(item_count, trunc(mean_count)::INTEGER) AS item_count, total_filled,
       item_count IS NULL AND mean_count IS NOT NULL AS count_filled
FROM (
    SELECT *, {_TOTAL_IS_GAP} AND batch_mean IS NOT NULL AS total_filled,
           avg(item_count) OVER (PARTITION BY batch_id) AS mean_count
    FROM ({_with_moments_sql("landed_orders")})
)
"""

FILL_NULLS_MODE = f"""
SELECT row_id, batch_id, coalesce(payment_method, usual_method) AS payment_method,
       coalesce(item_count, usual_count) AS item_count,
       if({_TOTAL_IS_GAP} AND usual_total IS NOT NULL, usual_total, order_total) AS order_total,
       (payment_method IS NULL AND usual_method IS NOT NULL)::INTEGER
           + (item_count IS NULL AND usual_count IS NOT NULL)::INTEGER
           + ({_TOTAL_IS_GAP} AND usual_total IS NOT NULL)::INTEGER AS filled_values
FROM landed_orders
LEFT JOIN ({_modes_sql("usual_method", "payment_method")}) USING (batch_id)
LEFT JOIN ({_modes_sql("usual_count", "item_count")}) USING (batch_id)
LEFT JOIN ({_modes_sql("usual_total", FINITE_TOTAL)}) USING (batch_id)
"""

FILL_NULLS_CONSTANT = f"""
SELECT row_id, batch_id, if({_TOTAL_IS_GAP}, 0, order_total) AS order_total,
       coalesce(item_count, 1) AS item_count, coalesce(payment_method, 'unknown') AS payment_method,
       {_TOTAL_IS_GAP}::INTEGER + (item_count IS NULL)::INTEGER + (payment_method IS NULL)::INTEGER
           AS filled_values
FROM landed_orders
"""

REMOVE_NEGATIVES_REMOVE = """
SELECT row_id, batch_id, order_id, order_total FROM landed_orders
WHERE order_total >= 0 OR isnan(order_total)
"""

REMOVE_NEGATIVES_ABSOLUTE = """
SELECT row_id, batch_id, abs(order_total) AS order_total,
       try_cast(abs(item_count::BIGINT) AS INTEGER) AS item_count,
       coalesce(order_total < 0 OR item_count < 0, false) AS changed
FROM landed_orders
"""

REMOVE_NEGATIVES_ZERO = """
SELECT row_id, batch_id, if(order_total < 0, 0, order_total) AS order_total,
       if(item_count < 0, 0, item_count) AS item_count,
       coalesce(order_total < 0 OR item_count < 0, false) AS changed
FROM landed_orders
"""


def _deduplicate_sql(keys: str, agg_func: str) -> str:
    return f"""
    SELECT row_id, batch_id, order_id, customer_id, order_total, order_date,
           count(*) OVER same_key AS copies
    FROM landed_orders
    WINDOW same_key AS (PARTITION BY batch_id, {keys})
    QUALIFY row_id = {agg_func}(row_id) OVER same_key
    """


DEDUPLICATE_FIRST = _deduplicate_sql("order_id", "min")
DEDUPLICATE_LAST = _deduplicate_sql("order_id, customer_id", "max")

FILTER_OUTLIERS_ZSCORE = f"""
SELECT row_id, batch_id, order_total, batch_mean, batch_stddev
FROM ({_with_moments_sql("landed_orders")})
WHERE {_TOTAL_IS_USUAL}
"""

TYPE_CAST = r"""
SELECT row_id, batch_id, fee AS shipping_fee, day AS ship_date,
       shipping_fee IS NOT NULL AND fee IS NULL AS fee_failed,
       ship_date IS NOT NULL AND day IS NULL AS date_failed
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(shipping_fee, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN try_cast(try_cast(trim(shipping_fee) AS DECIMAL(30, 2)) AS DECIMAL(10, 2))
                END AS fee,
           CASE WHEN regexp_full_match(ship_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                     AND trim(ship_date) >= '0001'
                THEN try_cast(trim(ship_date) AS DATE) END AS day
    FROM landed_orders
)
"""

FIX_REQUEST_VALIDATION = f"""
SELECT request_id, batch_id, status, if(status = 'ok', variant, NULL) AS variant,
       if(status = 'ok', threshold, NULL) AS threshold,
       if(status = 'ok', replace(input_path, '/raw/', '/remediated/'), NULL) AS target_path
FROM ({validate_requests_sql("fix_requests LEFT JOIN order_batches USING (batch_id)")})
"""

DUE_REQUESTS = f"""
SELECT * FROM ({validate_requests_sql("fix_requests JOIN order_batches USING (batch_id)")})
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC, request_id DESC) = 1
"""


def exact_repair_sql(requests_sql: str, extra_columns: str) -> str:
    """Build SQL that applies each batch's validated request, using exact medians and quartiles."""
    return f"""
    WITH planned AS (
        SELECT o.*, request_id, repair, variant, threshold, fix,
               if(fix.column_name = 'item_count', item_count, order_total) AS x,
               if(isfinite(x), x, NULL) AS finite_x,
               list_transform(fix.key_columns, lambda name: to_json(o) ->> name) AS key
        FROM landed_orders o JOIN ({requests_sql}) USING (batch_id)
        WHERE status = 'ok'
    ), figures AS (
        SELECT batch_id, if(min(x) = max(x), min(x), avg(x)) AS mean,
               if(min(x) = max(x), 0, stddev_pop(x)) AS spread,
               list(x ORDER BY x)[(count(*) + 3) // 4] AS q1,
               list(x ORDER BY x)[(count(*) + 1) // 2] AS median,
               list(x ORDER BY x)[(3 * count(*) + 3) // 4] AS q3
        FROM planned WHERE isfinite(x) GROUP BY 1
    ), repaired AS (
        SELECT *,
               CASE WHEN variant = 'absolute' THEN abs(x)
                    WHEN variant = 'zero' AND x < 0 THEN 0
                    WHEN x IS NULL OR isnan(x) THEN coalesce(CASE variant
                        WHEN 'mean' THEN mean WHEN 'median' THEN median WHEN 'mode' THEN commonest
                        WHEN 'constant' THEN fix.fill_value END, x)
                    ELSE x END AS new_x
        FROM planned
        LEFT JOIN figures USING (batch_id)
        LEFT JOIN ({_modes_sql("commonest", "finite_x", "planned")}) USING (batch_id)
        WINDOW same_key AS (PARTITION BY batch_id, key)
        QUALIFY CASE variant
            WHEN 'first' THEN row_id = min(row_id) OVER same_key
            WHEN 'last' THEN row_id = max(row_id) OVER same_key
            WHEN 'remove' THEN x >= 0
            WHEN 'iqr'
                THEN finite_x BETWEEN q1 - threshold * (q3 - q1) AND q3 + threshold * (q3 - q1)
            WHEN 'zscore' THEN abs(finite_x - mean) <= threshold * spread * (1 + 1e-9)
            ELSE true END
    )
    SELECT row_id, batch_id, order_id, request_id, repair,
           if(fix.column_name = 'order_total', new_x, order_total) AS order_total,
           if(fix.column_name = 'item_count', try_cast(trunc(new_x) AS INTEGER), item_count)
               AS item_count,
           {extra_columns}
    FROM repaired
    """


EXACTLY_REMEDIATED_ROWS = exact_repair_sql(DUE_REQUESTS, "order_date")


def validate_casts_sql(table: str) -> str:
    """Build SQL that selects type cast requests and adds ``new_type`` and a validation status."""
    return f"""
    SELECT *, coalesce(fix.to_type, if(fix.column_name = 'ship_date', 'date', 'decimal(10,2)'))
                  AS new_type,
           CASE WHEN (fix.column_name IN ('shipping_fee', 'ship_date')) IS NOT TRUE
                    THEN 'bad_column'
                WHEN NOT if(fix.column_name = 'ship_date', new_type = 'date',
                            new_type IN ('decimal(10,2)', 'double')) THEN 'bad_option'
                WHEN NOT contains(input_path, '/raw/') THEN 'same_path'
                ELSE 'ok' END AS status
    FROM {table} WHERE fix.fix_type = 'type_cast'
    """


def cast_rows_sql(requests_sql: str) -> str:
    """Build SQL that applies validated casts, adding ``old_text`` and ``new_text`` to each row."""
    return rf"""
    SELECT o.*, fix.column_name,
           if(fix.column_name = 'ship_date', o.ship_date, o.shipping_fee) AS old_text,
           CASE WHEN new_type = 'date' THEN c.ship_date::VARCHAR
                WHEN new_type <> 'double' THEN c.shipping_fee::VARCHAR
                WHEN regexp_full_match(old_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                     AND isfinite(try_cast(old_text AS DOUBLE))
                    THEN try_cast(old_text AS DOUBLE)::VARCHAR END AS new_text
    FROM landed_orders o JOIN ({TYPE_CAST}) c USING (row_id, batch_id)
    JOIN ({requests_sql}) USING (batch_id)
    WHERE status = 'ok'
    """


_DUE_CASTS = f"""
{validate_casts_sql("fix_requests JOIN order_batches USING (batch_id)")}
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

TYPE_CAST_REMEDIATION = f"""
SELECT batch_id, request_id, status, if(status = 'ok', new_type, NULL) AS stored_type,
       if(status = 'ok', count(row_id), NULL) AS rows_after,
       if(status = 'ok', count(new_text), NULL) AS values_cast,
       sum(try_cast(new_text AS DOUBLE)) AS cast_sum,
       if(status = 'ok', count(old_text) - count(new_text), NULL) AS values_failed,
       if(status = 'ok', replace(input_path, '/raw/', '/remediated/'), NULL) AS fixed_data_path
FROM ({_DUE_CASTS}) LEFT JOIN ({cast_rows_sql(_DUE_CASTS)}) USING (batch_id)
GROUP BY batch_id, request_id, status, new_type, input_path
"""


def _failure_counts_sql(table: str, suffix: str) -> str:
    return f"""
    SELECT b.batch_id, count(row_id) AS rows_{suffix},
           (count(order_id) < count(row_id))::INTEGER
           + (count(DISTINCT order_id) < count(order_id))::INTEGER
           + (count(*) FILTER (order_total < 0) > 0)::INTEGER
           + (count(*) FILTER (order_total > 1000000) > 0)::INTEGER
           + (count(*) FILTER (order_date >= arrived_at - INTERVAL 24 HOUR) = 0)::INTEGER
               AS failed_{suffix}
    FROM order_batches b LEFT JOIN {table} USING (batch_id) GROUP BY 1
    """


REMEDIATION_RECHECK = f"""
WITH remediated AS ({EXACTLY_REMEDIATED_ROWS})
SELECT batch_id, request_id, rows_before, rows_after, failed_before, failed_after,
       CASE WHEN failed_before + failed_after = 0 THEN 'clean' WHEN failed_after = 0 THEN 'cured'
            WHEN failed_after > failed_before THEN 'worse' ELSE 'still_failing' END AS verdict
FROM ({DUE_REQUESTS})
JOIN ({_failure_counts_sql("landed_orders", "before")}) USING (batch_id)
JOIN ({_failure_counts_sql("remediated", "after")}) USING (batch_id)
WHERE status = 'ok'
"""

_CHAIN_STEPS = f"""
WITH marked AS (
    SELECT row_id, batch_id, order_id, order_total,
           max(row_id) OVER (PARTITION BY batch_id, order_id) AS kept_row_id
    FROM landed_orders
), made_absolute AS (
    SELECT row_id, batch_id, order_id, order_total AS raw_total, abs(order_total) AS order_total
    FROM marked WHERE row_id = kept_row_id
), filled AS (
    SELECT row_id, batch_id, order_id, raw_total,
           CASE WHEN raw_total < 0 THEN 'absolute'
                WHEN {_TOTAL_IS_GAP} AND batch_mean IS NOT NULL THEN 'fill' END AS changed_by,
           if(changed_by = 'fill', batch_mean, order_total) AS order_total
    FROM ({_with_moments_sql("made_absolute")})
), tested AS (
    SELECT *, {_TOTAL_IS_USUAL} AS stays FROM ({_with_moments_sql("filled")})
)
"""

REPAIR_CHAIN = f"""
{_CHAIN_STEPS}
SELECT row_id, batch_id, order_id, order_total, changed_by FROM tested WHERE stays
"""

REPAIR_CHANGE_AUDIT = f"""
{_CHAIN_STEPS}
SELECT row_id, 'deduplicate' AS step_name, batch_id, 'dropped' AS change_kind,
       order_total AS old_total, NULL::DOUBLE AS new_total, kept_row_id
FROM marked WHERE row_id <> kept_row_id
UNION ALL
SELECT row_id, changed_by, batch_id, 'updated', raw_total, order_total, NULL
FROM filled WHERE changed_by IS NOT NULL
UNION ALL
SELECT row_id, 'outlier', batch_id, 'dropped', order_total, NULL, NULL FROM tested WHERE NOT stays
"""

# Maps each candidate repair to its drop condition and the new total for retained rows.
_FATES = {
    "fill_mean": (
        "false",
        f"if({_TOTAL_IS_GAP}, coalesce(batch_mean, order_total), order_total)",
    ),
    "negatives_remove": ("coalesce(order_total < 0, true)", "order_total"),
    "negatives_absolute": ("false", "abs(order_total)"),
    "negatives_zero": ("false", "if(order_total < 0, 0, order_total)"),
    "deduplicate_first": ("row_id > first_row_id", "order_total"),
    "outliers_zscore": (f"NOT {_TOTAL_IS_USUAL}", "order_total"),
}
_ALL_FATES = " UNION ALL ".join(
    f"SELECT batch_id, '{name}', order_total, {drop_condition}, {new_total} FROM prepared"
    for name, (drop_condition, new_total) in _FATES.items()
)

REPAIR_IMPACT_PREVIEW = f"""
WITH prepared AS (
    SELECT *, min(row_id) OVER (PARTITION BY batch_id, order_id) AS first_row_id
    FROM ({_with_moments_sql("landed_orders")})
), fates (batch_id, repair, old_total, goes, new_total) AS ({_ALL_FATES})
SELECT batch_id, repair, count(*) FILTER (goes) AS rows_removed,
       count(*) FILTER (NOT goes AND old_total IS DISTINCT FROM new_total) AS values_changed,
       (rows_removed + values_changed) / count(*) AS affected_share,
       affected_share > 0.1 AS too_many,
       coalesce(sum(new_total) FILTER (NOT goes AND isfinite(new_total)), 0) AS total_after
FROM fates
GROUP BY 1, 2
"""
