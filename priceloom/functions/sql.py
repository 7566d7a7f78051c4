"""SQL fragments shared by the DuckDB reference queries.

Each package defines its reference queries in its ``sql`` module. They are simple single-node implementations
that the tests compare the Spark jobs against. No job runs them.
"""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for the exact quotient of numbers with up to four decimal places, rounded half away from zero."""
    dividend, divisor = (
        f"CAST(CAST({value} AS DECIMAL(30, 4)) * 10000 AS HUGEINT)"
        for value in (numerator, denominator)
    )
    magnitude = f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    return f"CAST(CAST({unscaled_value} AS DECIMAL(30, 0)) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def rounded_mean(value: str, precision: int, scale: int) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})", precision, scale)


def cents(amount: str) -> str:
    return f"TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(18, 2))"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def json_object(text: str) -> str:
    """Build SQL that casts ``text`` to JSON if it is a single object and returns null otherwise."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_string(record: str, path: str) -> str:
    return _json_value(record, path, "'VARCHAR'", "VARCHAR")


def json_boolean(record: str, path: str) -> str:
    return _json_value(record, path, "'BOOLEAN'", "BOOLEAN")


def json_integer(record: str, path: str, data_type: str = "BIGINT") -> str:
    return _json_value(record, path, "'BIGINT', 'UBIGINT'", data_type)


def json_number(record: str, path: str, data_type: str = "DOUBLE") -> str:
    return _json_value(record, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", data_type)


def json_present(record: str, path: str) -> str:
    return f"coalesce(json_type({record}, '$.{path}') <> 'NULL', false)"


def iso_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"


def _json_value(record: str, path: str, json_types: str, data_type: str) -> str:
    value = f"TRY_CAST(json_extract_string({record}, '$.{path}') AS {data_type})"
    return (
        f"CASE WHEN json_type({record}, '$.{path}') IN ({json_types}) THEN {value} END"
    )
