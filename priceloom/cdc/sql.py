"""DuckDB SQL equivalents of the CDC queries."""

from priceloom.functions.sql import json_boolean, json_integer, json_object, json_string


def _decode_base64_decimal(path: str, data_type: str) -> str:
    hex_digits = f"hex(TRY(from_base64({json_string('j', path)})))"
    unsigned = f"TRY_CAST('0x' || {hex_digits} AS UBIGINT)"
    modulus = f"CAST(1 AS HUGEINT) << 4 * least(length({hex_digits}), 16)"
    signed = f"{unsigned} - CASE WHEN {hex_digits} >= '8' THEN {modulus} ELSE 0 END"
    return f"TRY_CAST(CAST({signed} AS DECIMAL(22, 0)) * 0.01 AS {data_type})"


CHANGES_CTE = f"""
changes AS (
    SELECT DISTINCT log_partition, log_offset, offer_id, {json_string("j", "op")} AS op,
           {json_integer("j", "ts_ms")} AS ts_ms, {_decode_base64_decimal("before.price", "DECIMAL(12, 2)")} AS price_before,
           {json_integer("j", "after.product_id")} AS product_id, {json_string("j", "after.seller")} AS seller,
           {_decode_base64_decimal("after.price", "DECIMAL(12, 2)")} AS price, {json_string("j", "after.currency")} AS currency,
           {json_boolean("j", "after.in_stock")} AS in_stock,
           {_decode_base64_decimal("after.discount_pct", "DECIMAL(5, 2)")} AS discount_pct
    FROM (SELECT *, {json_object("envelope")} AS j FROM offer_changes) WHERE op IN ('r', 'c', 'u', 'd')
)"""

IS_CURRENT = "row_number() OVER (PARTITION BY offer_id ORDER BY log_offset DESC, log_partition DESC) = 1 AND op <> 'd'"

CDC_REPLICA_CONVERGE_SQL = f"""
WITH {CHANGES_CTE}
SELECT offer_id, product_id, seller, price, currency, in_stock, discount_pct,
       count(*) OVER (PARTITION BY offer_id) AS applied_changes
FROM changes QUALIFY {IS_CURRENT}
"""

CDC_DECODED_CHANGE_LOG_SQL = f"""
WITH {CHANGES_CTE}
SELECT log_partition, log_offset, offer_id, op, price_before, price AS price_after,
       count(*) OVER (PARTITION BY op) AS op_total
FROM changes
"""
