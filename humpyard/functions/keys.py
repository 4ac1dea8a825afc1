"""SQL expressions for comparing and sorting rows by nullable columns."""

from collections.abc import Iterable

# Neither byte occurs in UTF-8 text.
_SEPARATOR = "string(X'FF')"
_NULL_CELL = "string(X'FE')"


def columns_equal(
    left: str, right: str, columns: Iterable[str], nulls_equal: bool = True
) -> str:
    """Build a predicate that checks two aliased DataFrames for equality on all ``columns``."""
    operator = "<=>" if nulls_equal else "="
    return " AND ".join(f"{left}.{name} {operator} {right}.{name}" for name in columns)


def sorts_before(left: str, right: str, columns: Iterable[str]) -> str:
    """Build a predicate that is true if the left row sorts strictly first in ``ascending_order``."""
    when_clauses = " ".join(
        f"WHEN NOT {left}.{name} <=> {right}.{name} "
        f"THEN coalesce({left}.{name} < {right}.{name}, {right}.{name} IS NULL)"
        for name in columns
    )
    return f"CASE {when_clauses} ELSE false END"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if all ``columns`` are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns) or "true"


def ascending_order(columns: Iterable[str]) -> list[str]:
    """Return the tie-breaking sort order: ascending, nulls last, strings by code point."""
    return [f"{name} NULLS LAST" for name in columns]


def latest_first_order(*tiebreakers: str) -> list[str]:
    """Return the version sort order: latest load first, then ascending by ``tiebreakers``."""
    return ["load_dttm DESC", *ascending_order(tiebreakers)]


def salted_join_condition(
    foreign_key: str, target_key: str, salt_columns: Iterable[str]
) -> str:
    """Build the outer join condition ``foreign_key = target_key``, salting null foreign keys.

    Null keys never match, so the shuffle can partition them by ``salt_columns``. This avoids the
    skew of sending them all to one task.
    """
    salted_key = f"coalesce({foreign_key}, xxhash64({', '.join(salt_columns)}))"
    return f"{salted_key} = {target_key} AND {foreign_key} IS NOT NULL"


def digest(columns: Iterable[str]) -> str:
    """Hash wide ``columns``, including nulls, to a SHA-256 digest truncated to 16 bytes."""
    values_sql = ", ".join(
        f"coalesce(string({name}), {_NULL_CELL})" for name in columns
    )
    # Make the result non-nullable, or a join would compute the hash again for its null check.
    return f"coalesce(substring(unhex(sha2(concat_ws({_SEPARATOR}, {values_sql}), 256)), 1, 16), X'')"
