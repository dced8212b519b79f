"""Secret scanning that links the parts of a credential, in SQL functions only.

A credential has up to three parts: who signs in, with what secret, and where. Some matches are alarming by
themselves. Others, such as a user name, a host or a four-digit password, are common in harmless text; these weak
candidates are reported only if a complementary part stands in the same scope.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import document_key, stored, text_or_empty

IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")


class CredentialRule(NamedTuple):
    """A kind of part. The pattern's group number `value` holds its value, and must end where the match ends."""

    kind: str
    role: str | None
    pattern: str
    value: int = 0
    min_length: int = 1
    weak: bool = False


_SECRET_NAME = r"(?i)(password|passwd|secret|token|api_?key)"
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_BASE64_CHAR = r"[A-Za-z0-9+/]"
_LOGIN_NAME = r"(?i)(?:user(?:_?name)?|login|(?:client|account|app)_?id)"
_MIXED_CASE_AND_DIGITS = (
    rf"(?={_BASE64_CHAR}*[a-z])(?={_BASE64_CHAR}*[A-Z])(?={_BASE64_CHAR}*\d)"
)

STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"{_SECRET_NAME}{_ASSIGNMENT}({_VALUE_CHAR}+)",
        value=2,
        min_length=6,
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", SECRET, r"[0-9a-f]{24,}"),
)
WEAK_RULES = (
    CredentialRule(
        "login",
        IDENTIFIER,
        rf"{_LOGIN_NAME}{_ASSIGNMENT}([\w.@+-]+)",
        value=1,
        weak=True,
    ),
    CredentialRule(
        "url_user", IDENTIFIER, r"://([^\s/:@]++)(?=:[^\s/@]++@)", value=1, weak=True
    ),
    CredentialRule(
        "short",
        SECRET,
        rf"{_SECRET_NAME}{_ASSIGNMENT}({_VALUE_CHAR}{{1,5}})(?!{_VALUE_CHAR})",
        value=2,
        weak=True,
    ),
    CredentialRule(
        "pass",
        SECRET,
        rf"""(?i)p(?<![a-z]p)(?:wd|in|ass(?:phrase)?){_ASSIGNMENT}([^\s"',;]+)""",
        value=1,
        weak=True,
    ),
    CredentialRule(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{32}}){_MIXED_CASE_AND_DIGITS}{_BASE64_CHAR}+=*",
        weak=True,
    ),
    CredentialRule(
        "url_password", SECRET, r"://[^\s/:@]++:([^\s/@]++)(?=@)", value=1, weak=True
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host|server|endpoint){_ASSIGNMENT}([\w.-]++(?::\d+)?)(?!://)",
        value=1,
        weak=True,
    ),
    CredentialRule(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]++@)?([\w.-]+(?::\d+)?)",
        value=1,
        weak=True,
    ),
)
RULES = (*STRONG_RULES, *WEAK_RULES)

# A scope ends at a blank line, a [section] header or a --- separator.
_SCOPE_END = CredentialRule("scope_end", None, r"\n[ \t\r]*+(?=\n|\[[^\]\n]*+\]|---)")


def _extract_matches(rule: CredentialRule) -> Column:
    return F.regexp_extract_all("text", F.lit(rule.pattern), 0)


def _measure_matches(rule: CredentialRule, order: int, matches: Column) -> Column:
    """Describe a rule's matches by their lengths, and by the length of the text that leads up to each."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        matches.alias("match"),
        F.regexp_extract_all("text", pattern, rule.value).alias("value"),
        F.slice(F.split("text", pattern), 1, F.size(matches)).alias("gap"),
    )

    def describe(piece: Column, number: Column) -> Column:
        return F.struct(
            F.lit(order).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).cast("string").alias("role"),
            F.lit(rule.weak).alias("weak"),
            number.alias("number"),
            *(
                F.length(piece[name]).alias(f"{name}_length")
                for name in ("gap", "match", "value")
            ),
            (F.length(piece["value"]) >= rule.min_length).alias("long_enough"),
        )

    return F.when(F.size(matches) > 0, F.transform(pieces, describe)).otherwise(
        F.array()
    )


def _find_candidates(docs: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return every match with its position and scope. Only lengths are shuffled, never the secrets or the texts."""
    matches = {
        f"matches_{order}": _extract_matches(rule) for order, rule in enumerate(rules)
    }
    matched = docs.select(document_key(), text_or_empty().alias("text")).withColumns(
        matches
    )
    measured = [
        _measure_matches(rule, order, F.col(f"matches_{order}"))
        for order, rule in enumerate(rules)
    ]
    # Scopes matter only in the few texts that have any part.
    scope_ends = F.when(F.size(F.concat(*matches)) > 0, _extract_matches(_SCOPE_END))
    measured.append(_measure_matches(_SCOPE_END, len(rules), scope_ends))
    text_so_far = F.sum(F.col("gap_length") + F.col("match_length"))
    return (
        matched.select("doc", F.inline(F.concat(*measured)))
        .distinct()
        .repartition("doc")
        .withColumn(
            "end", text_so_far.over(Window.partitionBy("doc", "rule").orderBy("number"))
        )
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .withColumn("start", F.expr("IF(weak, value_start, `end` - match_length)"))
        .withColumn(
            "scope",
            F.count_if(F.isnull("role")).over(
                Window.partitionBy("doc").orderBy("start")
            ),
        )
        .filter("role IS NOT NULL AND long_enough")
        .select(
            "doc",
            "rule",
            "kind",
            "role",
            "weak",
            "scope",
            "start",
            "value_start",
            "end",
        )
    )


def _link_complementary_parts(parts: DataFrame) -> DataFrame:
    """Find for each part the start of the nearest complementary part of each role, anywhere in its scope.

    The edges of the values are swept in both directions. Where a value opens, it meets the last one that has
    closed, and where it closes, the next one to open. So no pairs are made, however many parts a scope has.
    """
    edges = parts.selectExpr(
        "*", "stack(2, value_start, true, `end`, false) AS (place, opens)"
    )
    place = F.col("place")
    opens = F.col("opens")
    start = F.col("start")
    so_far = Window.partitionBy("doc", "scope").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward = so_far.orderBy(place, opens)
    backward = so_far.orderBy(place.desc(), opens.desc())

    def met(role: str) -> Column:
        has_role = F.col("role") == role
        before = F.min(
            F.when(has_role & ~opens, F.struct((-place).alias("negated"), start))
        ).over(forward)
        after = F.min(F.when(has_role & opens, F.struct(place, start))).over(backward)
        distance = F.when(opens, place + before["negated"]).otherwise(
            after["place"] - place
        )
        other = F.when(opens, before["start"]).otherwise(after["start"])
        return F.struct(distance.alias("distance"), other.alias("start"))

    def nearest(role: str) -> Column:
        complementary = (F.col("role") != role) & F.lit(SECRET).isin(
            F.col("role"), role
        )
        return F.min(
            F.when(complementary & F.col(role)["start"].isNotNull(), F.col(role))
        )["start"]

    return (
        edges.withColumns({role: met(role) for role in ROLES})
        .groupBy("doc", "rule", "start")
        .agg(*(nearest(role).alias(f"{role}_at") for role in ROLES))
    )


def find_credentials(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES
) -> DataFrame:
    """Return one row per reported part of a credential.

    Each rule's matches are the leftmost ones that don't overlap. A secret complements an identifier or an
    endpoint, and the other way round, if their values share a scope and don't overlap, however far apart they
    are. Strong parts are always reported, weak ones only with a complement.

    Columns: `doc`; `rule` (its index), `kind`, `role` and `weak`; `scope`; `start`, `value_start` and `end` in code
    points, end excluded, where a strong part spans its match and a weak part its value; and `identifier_at`,
    `secret_at` and `endpoint_at`, the starts of the nearest complements.

    Null and empty texts have no parts. Repeated rows report their parts once. Of two equally near complements,
    the earlier is named.
    """
    parts = stored(_find_candidates(docs, rules), "credential-parts")
    linked = F.coalesce(*(f"{role}_at" for role in ROLES)).isNotNull()
    return parts.join(
        _link_complementary_parts(parts), ["doc", "rule", "start"], "left"
    ).filter(~F.col("weak") | linked)
