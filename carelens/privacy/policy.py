"""Mask the JSON paths configured for a deployment, such as addresses and free-text answers."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from carelens.functions.json import (
    EachElement,
    EachValue,
    JsonPath,
    Step,
    has_value,
    json_text,
    parse_variant,
    replace_paths,
    to_text,
    parse_failure_reason,
    values_at,
)
from carelens.functions.keyed import KeyedRandom
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.privacy.remapping import DEPENDENT_KINDS
from carelens.privacy.secret import resolve_secret
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import list_children, resolve_output_dir, touch
from carelens.sources.tables import read_table

KNOWN_KINDS = ("client", *DEPENDENT_KINDS)
REDACTED = "***"
# Maps each action to the column that counts the values it replaced.
ACTION_COUNT_COLUMNS = {"redact": "redacted", "tokenise": "tokenised"}

_PATH_PART = re.compile(r"([^.\[\]]+)((?:\[\])*)")


@dataclass(frozen=True)
class Rule:
    """A rule that redacts or tokenises the values at a JSON path in the bodies of one record kind.

    A path consists of dot-separated keys, with `[]` for all elements of an array and `*` for all values of an object.
    If `fields` is set, the path must begin with `obs[]`, and the rule covers only the answers to those form fields.
    """

    kind: str
    path: str
    action: str
    fields: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in KNOWN_KINDS or self.action not in ACTION_COUNT_COLUMNS:
            raise ValueError(
                f"A rule needs a kind from {KNOWN_KINDS} and an action from {tuple(ACTION_COUNT_COLUMNS)}: {self}"
            )
        if not all(map(_PATH_PART.fullmatch, self.path.split("."))):
            raise ValueError(f"Not a path: {self.path!r}")
        if self.fields and (
            isinstance(self.fields, str) or not self.path.startswith("obs[]")
        ):
            raise ValueError(
                f"Fields are a list, and apply only to a path that begins with obs[]: {self}"
            )

    @property
    def steps(self) -> JsonPath:
        steps = []
        for key, brackets in _PATH_PART.findall(self.path):
            steps += [
                EachValue() if key == "*" else key,
                *[EachElement()] * brackets.count("[]"),
            ]
        if self.fields:
            steps[1] = EachElement("formSubmissionField", tuple(self.fields))
        return tuple(steps)


# Redacts the leaks that `masking_leak_audit` usually finds, and tokenises the provider who entered each record.
DEFAULT_POLICY = (
    Rule("client", "addresses[].addressFields.*", "redact"),
    Rule("event", "obs[].values[]", "redact", ("Notes", "Guardian_Surname")),
    Rule(
        "event", "obs[].humanReadableValues[]", "redact", ("Notes", "Guardian_Surname")
    ),
    *[Rule(kind, "providerId", "tokenise") for kind in ("event", "action", "alert")],
)


def read_policy(path: str) -> list[Rule]:
    """Read a policy from a JSON file containing a list of objects with the fields of `Rule`."""
    return [Rule(**rule) for rule in json.loads(Path(path).read_text(encoding="utf-8"))]


def _steps_may_overlap(first: Step, second: Step) -> bool:
    if isinstance(first, EachElement) and isinstance(second, EachElement):
        return not (first.texts and second.texts) or bool(
            {*first.texts} & {*second.texts}
        )
    both_object_steps = not isinstance(first, EachElement) and not isinstance(
        second, EachElement
    )
    return both_object_steps and (first == second or EachValue() in (first, second))


def require_disjoint_rules(policy: Sequence[Rule]) -> None:
    """Raise if two rules can match the same value, since the result would be ambiguous."""
    for first, second in combinations(policy, 2):
        if first.kind == second.kind and all(
            map(_steps_may_overlap, first.steps, second.steps)
        ):
            raise ValueError(f"These rules overlap: {first} and {second}")


def apply_policy(records: DataFrame, policy: Sequence[Rule], secret: str) -> DataFrame:
    """Mask the record bodies and add per-record counts of `redacted` and `tokenised` values.

    Only existing, non-null values change. A token is a UUID derived only from the secret and the value's text,
    so equal values get the same token across all records. A body that cannot be parsed is set to null.
    """
    require_disjoint_rules(policy)
    body = col("_body")
    rules_by_kind = defaultdict(list)
    for rule in policy:
        rules_by_kind[rule.kind].append(rule)
    replacers = {
        "redact": lambda _: lit(REDACTED),
        "tokenise": lambda value: KeyedRandom(secret, json_text(value)).uuid("token"),
    }

    def make_masker(action: str) -> Callable[[Column], Column]:
        return lambda value: when(
            has_value(value), replacers[action](value).cast("variant")
        ).otherwise(value)

    def case_by_kind(build_expr: Callable[[Sequence[Rule]], Column]) -> Column:
        case_expr = when(lit(False), build_expr([]))
        for kind, rules in rules_by_kind.items():
            case_expr = case_expr.when(col("kind") == kind, build_expr(rules))
        return case_expr.otherwise(build_expr([]))

    def count_masked(action: str) -> Column:
        def count_matches(rule: Rule) -> Column:
            return size(F.filter(values_at(body, rule.steps), has_value))

        return case_by_kind(
            lambda rules: sum(
                (count_matches(rule) for rule in rules if rule.action == action), lit(0)
            )
        )

    edited = case_by_kind(
        lambda rules: replace_paths(
            body, {rule.steps: make_masker(rule.action) for rule in rules}
        )
    )
    counts = {
        column: count_masked(action) for action, column in ACTION_COUNT_COLUMNS.items()
    }
    parsed = with_column_once(records, "_body", parse_variant(col("body")))
    return parsed.withColumns({"body": to_text(edited), **counts}).drop("_body")


def find_unparseable_bodies(records: DataFrame) -> DataFrame:
    """Return `(record_id, reason)` for the bodies that masking cannot parse and therefore omits."""
    body = col("body")
    unparsed = records.filter(body.isNotNull() & parse_variant(body).isNull())
    return unparsed.select("record_id", parse_failure_reason(body).alias("reason"))


def claim_output_dir(
    spark: SparkSession, output_dir: str | None, job: str, policy: Sequence[Rule]
) -> str:
    """Reserve the output directory for this job and policy with a marker file, and return its path.

    The directory is shared as a whole and retains earlier releases, so a stricter policy needs a separate directory.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    rules = sorted(
        (rule.kind, rule.path, rule.action, sorted(rule.fields)) for rule in policy
    )
    marker = f"_masked-{hashlib.sha256(repr((job, rules)).encode()).hexdigest()[:16]}"
    if (entries := list_children(spark, output_dir)) and marker not in entries:
        raise FileExistsError(
            f"{output_dir} may hold less masked data. Write this copy to a new folder."
        )
    touch(spark, f"{output_dir}/{marker}")
    return output_dir


def mask_by_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    policy: Sequence[Rule] = DEFAULT_POLICY,
) -> DataFrame:
    """Write the server's records with the policy's JSON paths redacted or tokenised, and count changes per record.

    The output directory must be new, or previously written by this job with the same policy.
    """
    records = repartition_if_small(
        read_table(spark, data_dir, "core_records"), "record_id"
    )
    masked = apply_policy(records, policy, resolve_secret(secret, output_dir))
    tables = {
        "core_records": masked,
        "malformed_bodies": find_unparseable_bodies(records),
    }
    stored = replace_tables(
        tables, claim_output_dir(spark, output_dir, "mask_by_policy", policy)
    )["core_records"]
    return stored.select("record_id", "kind", *ACTION_COUNT_COLUMNS.values(), "body")
