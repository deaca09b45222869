"""Fragments shared by the DuckDB statements that state what the jobs return."""


def ratio2_sql(numerator: str, denominator: str) -> str:
    """Integer ratio rounded half away from zero to two decimals, as DuckDB SQL."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
            f"((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END)")


def cents_sql(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS HUGEINT)"


def date_sql(text: str) -> str:
    """The first ten characters as a date when they read yyyy-MM-dd, else NULL."""
    return (f"(CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(substr({text}, 1, 10) AS DATE) END)")


PRICED_PRODUCTS = "(SELECT *, CAST(price AS DECIMAL(18,2)) AS price2 FROM products)"
