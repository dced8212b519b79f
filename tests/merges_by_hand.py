"""Row-by-row reference implementations of the SCD merges, used to verify the Spark jobs."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

from tests.made_up import OPEN_END_DATE

_ACCOUNT_COLUMNS = ("account_id", "account_name", "email", "created_at", "updated_at")
_ATTRIBUTES = {
    "category": ("Categoría", "string_value"),
    "duration": ("Duración", "decimal_value"),
}


def compute_surrogate_key(*values) -> str:
    key_parts = (
        str(value).rstrip("0") if getattr(value, "microsecond", 0) else str(value)
        for value in values
    )
    return md5("".join(key_parts).encode()).hexdigest()


def merge_account_records(versions: list[dict], records: list[dict]) -> None:
    """Merge each account's latest complete record into `versions`. Records omit the keys of null values."""
    complete_records = [row for row in records if set(_ACCOUNT_COLUMNS) <= set(row)]
    complete_records.sort(
        key=lambda row: (
            row["updated_at"],
            row["account_name"],
            row["email"],
            row["created_at"],
        )
    )
    current_by_id = {row["account_id"]: row for row in versions if row["is_current"]}
    for row in {row["account_id"]: row for row in complete_records}.values():
        valid_from = row["updated_at"].date()
        if current := current_by_id.get(row["account_id"]):
            is_unchanged = (row["account_name"], row["email"]) == (
                current["account_name"],
                current["email"],
            )
            if is_unchanged or row["updated_at"] <= current["updated_at"]:
                continue
            current.update(valid_to=valid_from - timedelta(1), is_current=False)
        key = compute_surrogate_key(*(row[name] for name in _ACCOUNT_COLUMNS))
        versions.append(
            {
                "account_key": key,
                **row,
                "valid_from": valid_from,
                "valid_to": OPEN_END_DATE,
                "is_current": True,
            }
        )


def _greatest(values):
    return max((value for value in values if value is not None), default=None)


def merge_content_rows(
    versions: list[dict],
    content_id: int,
    row: dict,
    attributes: list[dict],
    only_newer: bool = False,
) -> bool:
    """Merge one extract's rows into a content's versions (ordered oldest first). Return False if rejected."""
    old = versions[-1] if versions else defaultdict(lambda: None)
    new = {
        name: old[name] if row.get(name) is None else row[name]
        for name in ("title", "description", "content_type")
    }
    new["updated_at"] = row.get("updated_at") or _greatest(
        attr.get("created_at") for attr in attributes
    )
    for name, (attr_name, value_column) in _ATTRIBUTES.items():
        candidates = [
            (
                attr.get(value_column)
                if attr.get("attribute_name") == attr_name
                else old[name]
            )
            for attr in attributes
        ]
        new[name] = _greatest(candidates or [old[name]])
    changed_columns = {
        name
        for name, value in new.items()
        if None not in (value, old[name]) and value != old[name]
    }

    is_recent = new["updated_at"] and new["updated_at"] >= (
        old["updated_at"] or datetime.min
    )
    if only_newer and changed_columns and not is_recent:
        return False
    if versions and not changed_columns & {"content_type", "category", "duration"}:
        for version in versions if changed_columns & {"title", "description"} else []:
            version.update(
                {name: new[name] for name in ("title", "description", "updated_at")}
            )
        return True
    if None in (new["title"], new["content_type"], new["updated_at"]):
        return False
    valid_from = new["updated_at"].date()
    if versions and valid_from < old["valid_from"]:
        return False
    old.update(valid_to=valid_from - timedelta(1), is_current=False)
    if new["duration"] is not None:
        new["duration"] = int(Decimal(new["duration"]).to_integral_value(ROUND_HALF_UP))
    identity = {
        "content_id": content_id,
        "version_no": len(versions) + 1,
        "created_at": None,
    }
    versions.append(
        {
            **new,
            **identity,
            "valid_from": valid_from,
            "valid_to": OPEN_END_DATE,
            "is_current": True,
        }
    )
    return True
