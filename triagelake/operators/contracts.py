"""Contract registry: checking, seeding, and compiling contracts to columns.

A contract is a JSON Schema text per event type.  Instead of validating each
payload with a per-row library, every contract is compiled once, when the plan
is built, into native column predicates over the payload's VARIANT.  The
registry is a small dimension table (one row per event type), so it is read on
the driver to build the expression, which then travels inside the plan.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.functions import json as jf
from triagelake.functions.text import ecma_to_java_regex, is_calendar_date, is_rfc3339

SUPPORTED_KEYWORDS = (
    "type",
    "properties",
    "required",
    "enum",
    "pattern",
    "minimum",
    "maximum",
    "format",
    "default",
)
TYPE_NAMES = ("object", "string", "number", "integer", "boolean")
FORMATS = ("date", "date-time")


# The registry check runs in Python workers, which may not have this package
# installed; ship the functions of these modules with the task instead.
for _module in (__name__, ecma_to_java_regex.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])


class ContractError(ValueError):
    """A contract the validator cannot use; names its event type."""


def _reject_constant(name: str):
    raise ValueError(f"invalid JSON constant {name}")


def parse_json_text(text: str):
    """Strict JSON parse (no NaN or Infinity) that keeps every digit of a number."""
    return json.loads(text, parse_constant=_reject_constant, parse_float=Decimal)


def _is_number(x) -> bool:
    return isinstance(x, (int, float, Decimal)) and not isinstance(x, bool) and math.isfinite(x)


def schema_problem(node) -> str | None:
    """The first keyword of a schema node that the validator cannot use, else None."""
    if not isinstance(node, dict):
        return "schema"
    for key, arg in node.items():
        if key not in SUPPORTED_KEYWORDS:
            return key
        if key == "type":
            names = arg if isinstance(arg, list) else [arg]
            if not names or not all(isinstance(n, str) and n in TYPE_NAMES for n in names):
                return key
        elif key == "properties":
            if not isinstance(arg, dict):
                return key
            for sub in arg.values():
                problem = schema_problem(sub)
                if problem:
                    return problem
        elif key == "required":
            if not isinstance(arg, list) or not all(isinstance(n, str) for n in arg):
                return key
        elif key == "enum":
            if not isinstance(arg, list):
                return key
        elif key == "pattern":
            if not isinstance(arg, str):
                return key
        elif key in ("minimum", "maximum"):
            if not _is_number(arg):
                return key
        elif key == "format":
            if arg not in FORMATS:
                return key
    return None


def contract_problem(schema_text: str | None) -> str | None:
    """Why a contract text cannot be used ('not_json' or a keyword), or None."""
    if schema_text is None:
        return "not_json"
    try:
        doc = parse_json_text(schema_text)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    return schema_problem(doc)


def patterns_of(node) -> list[str]:
    """Every pattern of a usable schema, as the running job will match it."""
    own = [ecma_to_java_regex(node["pattern"])] if "pattern" in node else []
    return own + [p for sub in node.get("properties", {}).values() for p in patterns_of(sub)]


def registry_check(contracts: DataFrame) -> DataFrame:
    """One row per registry row: ``event_type, ok, problem``.

    Runs as a Spark job over every row; the per-contract check is a small
    Python helper applied to Arrow batches.  Patterns are then compiled by the
    engine that will match them, so a contract that passes cannot fail a job.
    """

    def check(batches):
        for pdf in batches:
            problems = [contract_problem(s) for s in pdf["schema"]]
            yield pd.DataFrame(
                {
                    "event_type": pdf["event_type"],
                    "problem": problems,
                    "patterns": [
                        [] if problem else patterns_of(parse_json_text(s))
                        for s, problem in zip(pdf["schema"], problems, strict=True)
                    ],
                }
            )

    checked = contracts.select("event_type", "schema").mapInPandas(
        check, "event_type string, problem string, patterns array<string>"
    )
    compiled = F.transform(
        "patterns", lambda p: F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), p)
    )
    problem = F.coalesce("problem", F.when(F.exists(compiled, lambda p: p.isNull()), F.lit("pattern")))
    return checked.select("event_type", problem.isNull().alias("ok"), problem.alias("problem"))


def assert_registry_usable(contracts: DataFrame) -> None:
    """Stop before any job starts when a contract is not usable, naming it."""
    bad = (
        registry_check(contracts)
        .where(~F.col("ok"))
        .orderBy("event_type")
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise ContractError(
            f"contract for event type {row['event_type']!r} cannot be used: {row['problem']}"
        )


# ----------------------------------------------------------------------------
# Compilation
# ----------------------------------------------------------------------------

VIOLATION_TYPE = "struct<path:string,keyword:string>"
RULE_TYPE = (
    "struct<path:string,keyword:string,field:string,expected:string,"
    "applies:boolean,passes:boolean,value_text:string>"
)


@dataclass
class Rule:
    path: str
    keyword: str
    field: str
    expected: str | None
    applies: Column
    passes: Column
    value_text: Column | None = None

    def column(self) -> Column:
        return F.struct(
            F.lit(self.path).alias("path"),
            F.lit(self.keyword).alias("keyword"),
            F.lit(self.field).alias("field"),
            F.lit(self.expected).cast("string").alias("expected"),
            F.coalesce(self.applies, F.lit(False)).alias("applies"),
            F.coalesce(self.passes, F.lit(False)).alias("passes"),
            (self.value_text if self.value_text is not None else F.lit(None))
            .cast("string")
            .alias("value_text"),
        )


def _kind_matches(kind: Column, value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return (kind == "number") & jf.is_whole_number(value)
    return kind == type_name


def _literal_equals(kind: Column, value: Column, literal) -> Column:
    if literal is None:
        return kind == "null"
    if isinstance(literal, bool):
        return (kind == "boolean") & (F.try_variant_get(value, "$", "boolean") == F.lit(literal))
    if isinstance(literal, str):
        return (kind == "string") & (F.try_variant_get(value, "$", "string") == F.lit(literal))
    if isinstance(literal, (int, Decimal)):
        exact, number = jf.beside(value, Decimal(literal))
        return (kind == "number") & F.coalesce(exact == number, jf.as_double(value) == F.lit(float(literal)))
    canonical = json.dumps(literal, separators=(",", ":"), ensure_ascii=False, default=float)
    return F.to_json(value) == F.to_json(F.parse_json(F.lit(canonical)))


def _bound(kind: Column, value: Column, bound, op: str) -> Column:
    exact, number = jf.beside(value, Decimal(bound))
    double = jf.as_double(value)
    if op == ">=":
        return F.coalesce(exact >= number, double >= F.lit(float(bound)))
    return F.coalesce(exact <= number, double <= F.lit(float(bound)))


def _violation_array(rules: list["Rule"]) -> Column:
    """Failing (path, keyword) pairs, distinct and sorted, without higher-order functions.

    Conditions sharing a (path, keyword) are OR-ed; pairs are emitted in
    sorted order and ``array_except`` with a null drops the passing ones, so
    the whole check stays inside generated code.
    """
    fails: dict[tuple[str, str], Column] = {}
    for r in rules:
        cond = F.coalesce(r.applies & ~r.passes, F.lit(False))
        key = (r.path, r.keyword)
        fails[key] = cond if key not in fails else (fails[key] | cond)
    if not fails:
        return F.array().cast(f"array<{VIOLATION_TYPE}>")
    items = [
        F.when(cond, F.struct(F.lit(path).alias("path"), F.lit(kw).alias("keyword")))
        for (path, kw), cond in sorted(fails.items())
    ]
    none = F.array(F.lit(None).cast(VIOLATION_TYPE))
    return F.array_except(F.array(*items), none)


@dataclass
class _Members:
    """Member VARIANTs and kinds, computed once per distinct path in a projection."""

    columns: dict = field(default_factory=dict)

    def name(self, path: str, suffix: str) -> str:
        key = (path, suffix)
        if key not in self.columns:
            self.columns[key] = f"__c{len(self.columns)}"
        return self.columns[key]


class CompiledContract:
    def __init__(self, event_type: str, schema: dict, assert_format: bool):
        self.event_type = event_type
        self.schema = schema
        self.assert_format = assert_format
        props = schema.get("properties") or {}
        self.declared = sorted(props.keys())
        self.required = list(dict.fromkeys(schema.get("required") or []))

    def node_paths(self, node=None, path="", variant_path="$"):
        """(instance path, VARIANT path) of every declared or required member."""
        node = self.schema if node is None else node
        out = []
        names = list((node.get("properties") or {}).keys()) + list(node.get("required") or [])
        for name in dict.fromkeys(names):
            sub_path = f"{path}/{name}"
            sub_vpath = variant_path + jf.member_path(name)[1:]
            out.append((sub_path, sub_vpath))
            sub = (node.get("properties") or {}).get(name)
            if isinstance(sub, dict):
                out.extend(self.node_paths(sub, sub_path, sub_vpath))
        return out

    def rules(self, value_of, kind_of) -> list[Rule]:
        return self._node_rules(self.schema, "", value_of, kind_of)

    def _node_rules(self, node: dict, path: str, value_of, kind_of) -> list[Rule]:
        value, kind = value_of(path), kind_of(path)
        present = kind.isNotNull()
        is_object = kind == "object"
        field_name = path.rsplit("/", 1)[-1] if path else ""
        rules: list[Rule] = []
        if "type" in node:
            names = node["type"] if isinstance(node["type"], list) else [node["type"]]
            match = F.lit(False)
            for n in names:
                match = match | _kind_matches(kind, value, n)
            rules.append(Rule(path, "type", field_name, ",".join(names), present, match))
        if "enum" in node:
            match = F.lit(False)
            for lit_value in node["enum"]:
                match = match | _literal_equals(kind, value, lit_value)
            rules.append(Rule(path, "enum", field_name, None, present, match, F.to_json(value)))
        if "pattern" in node:
            regex = ecma_to_java_regex(node["pattern"])
            text = F.try_variant_get(value, "$", "string")
            rules.append(Rule(path, "pattern", field_name, node["pattern"], kind == "string", text.rlike(regex)))
        for kw, op in (("minimum", ">="), ("maximum", "<=")):
            if kw in node:
                rules.append(
                    Rule(path, kw, field_name, str(node[kw]), kind == "number", _bound(kind, value, node[kw], op))
                )
        if "format" in node and self.assert_format:
            text = F.try_variant_get(value, "$", "string")
            check = is_calendar_date(text) if node["format"] == "date" else is_rfc3339(text)
            rules.append(Rule(path, "format", field_name, node["format"], kind == "string", check))
        for name in dict.fromkeys(node.get("required") or []):
            sub_present = kind_of(f"{path}/{name}").isNotNull()
            rules.append(Rule(path, "required", name, None, is_object, sub_present))
        for name, sub in (node.get("properties") or {}).items():
            if isinstance(sub, dict):
                rules.extend(self._node_rules(sub, f"{path}/{name}", value_of, kind_of))
        return rules


_COMPILED: dict = {}


class ContractSet:
    """The compiled registry: adds validation columns to a DataFrame of deliveries."""

    def __init__(
        self,
        rows: list[tuple[str, str]],
        assert_format: bool = True,
        extra_checks: Callable[[Column, Column], Column] | None = None,
    ):
        """Compile ``(event_type, schema text)`` rows.

        ``extra_checks(event_type, body)`` is an optional validator plug-in: a
        column expression giving more ``array<struct<path,keyword>>``
        violations for a well-formed body of a registered type (null or empty
        when it passes).  It should be built from Spark functions; a
        ``pandas_udf`` also works where no built-in can express the rule.
        """
        self.assert_format = assert_format
        self.extra_checks = extra_checks
        self._built: dict = {}
        self.contracts: dict[str, CompiledContract] = {}
        for event_type, text in rows:
            problem = contract_problem(text)
            if problem:
                raise ContractError(f"contract for event type {event_type!r} cannot be used: {problem}")
            self.contracts[event_type] = CompiledContract(event_type, parse_json_text(text), assert_format)
        self.schemas = {et: text for et, text in rows}

    @classmethod
    def from_registry(
        cls,
        contracts: DataFrame,
        assert_format: bool = True,
        extra_checks: Callable[[Column, Column], Column] | None = None,
    ) -> "ContractSet":
        """Check every registry row as a Spark job, then compile the registry."""
        assert_registry_usable(contracts)
        rows = [(r["event_type"], r["schema"]) for r in contracts.select("event_type", "schema").collect()]
        # Compiled registries are reused within a session: building the
        # column expressions, not checking the registry, is the costly part.
        key = (id(contracts.sparkSession.sparkContext), tuple(sorted(rows)), assert_format, extra_checks)
        cached = _COMPILED.get(key)
        if cached is None:
            cached = _COMPILED[key] = cls(rows, assert_format, extra_checks)
        return cached

    @property
    def event_types(self) -> list[str]:
        return sorted(self.contracts)

    def has_contract(self, event_type: Column) -> Column:
        if not self.contracts:
            return F.lit(False)
        return F.coalesce(event_type.isin(self.event_types), F.lit(False))

    def schema_text(self, event_type: Column) -> Column:
        out = None
        for et in self.event_types:
            out = (F.when if out is None else out.when)(event_type == F.lit(et), F.lit(self.schemas[et]))
        return out if out is not None else F.lit(None).cast("string")

    def _by_type(self, event_type: Column, build) -> Column:
        out = None
        for et in self.event_types:
            out = (F.when if out is None else out.when)(event_type == F.lit(et), build(self.contracts[et]))
        return out

    def annotate(
        self,
        df: DataFrame,
        body: str = "body",
        event_type: str = "event_type",
        keep_rules: bool = True,
    ) -> DataFrame:
        """Add ``parsed, well_formed, root_kind, has_contract, rules, violations, valid``.

        ``rules`` holds one struct per (path, keyword[, field]) check of the
        delivery's contract with whether it applies and passes; ``violations``
        is the sorted, distinct (path, keyword) list of failing checks; both are
        null for malformed bodies or unknown types.
        """
        et = F.col(event_type)
        # A few wide selects instead of one withColumn per column: each call
        # re-analyses the plan, which dominates planning for large registries.
        staged = df.select("*", jf.strict_parse(F.col(body)).alias("parsed"))
        well_formed = F.col("parsed").isNotNull()
        staged = staged.select(
            "*",
            well_formed.alias("well_formed"),
            F.when(well_formed, jf.root_kind(F.col(body))).alias("root_kind"),
            self.has_contract(et).alias("has_contract"),
        )
        checked = F.col("well_formed") & F.col("has_contract")

        cache_key = (body, event_type, keep_rules)
        if cache_key not in self._built:
            self._built[cache_key] = self._build(et, checked, body, keep_rules)
        values, kinds, outputs = self._built[cache_key]
        if values:
            staged = staged.select("*", *values).select("*", *kinds)
        kept = [c for c in staged.columns if not c.startswith("__c")]
        staged = staged.select(*kept, *outputs)
        return staged.withColumn("valid", F.when(checked, F.size("violations") == 0))

    def _build(self, et: Column, checked: Column, body: str, keep_rules: bool):
        """Column expressions for the member values, their kinds, and the outputs."""
        members = _Members()
        path_types: dict[tuple[str, str], list[str]] = {}
        for et_name, contract in self.contracts.items():
            for path, vpath in contract.node_paths():
                path_types.setdefault((path, vpath), []).append(et_name)
        values, kinds = [], []
        for (path, vpath), types in path_types.items():
            value_name = members.name(path, "v")
            kind_name = members.name(path, "k")
            values.append(
                F.when(checked & et.isin(types), F.try_variant_get(F.col("parsed"), vpath, "variant")).alias(value_name)
            )
            kinds.append(jf.value_kind(F.col(value_name)).alias(kind_name))

        def value_of(path: str) -> Column:
            if path == "":
                return F.col("parsed")
            return F.col(members.columns[(path, "v")])

        def kind_of(path: str) -> Column:
            if path == "":
                return F.col("root_kind")
            return F.col(members.columns[(path, "k")])

        checked_rules = {et: c.rules(value_of, kind_of) for et, c in self.contracts.items()}
        outputs = []
        if keep_rules:
            rules = self._by_type(
                et, lambda c: F.array(*[r.column() for r in checked_rules[c.event_type]]).cast(f"array<{RULE_TYPE}>")
            )
            rules = F.when(checked, rules) if rules is not None else F.lit(None).cast(f"array<{RULE_TYPE}>")
            outputs.append(rules.alias("rules"))
        violations = self._by_type(et, lambda c: _violation_array(checked_rules[c.event_type]))
        if violations is None:
            violations = F.lit(None).cast(f"array<{VIOLATION_TYPE}>")
        if self.extra_checks is not None:
            extra = F.coalesce(
                self.extra_checks(et, F.col(body)).cast(f"array<{VIOLATION_TYPE}>"),
                F.array().cast(f"array<{VIOLATION_TYPE}>"),
            )
            violations = F.array_sort(F.array_union(violations, extra))
        outputs.append(F.when(checked, violations).alias("violations"))
        return values, kinds, outputs

    def declared_names(self, event_type: Column) -> Column:
        out = self._by_type(
            event_type, lambda c: F.array(*[F.lit(n) for n in c.declared]).cast("array<string>")
        )
        return out if out is not None else F.lit(None).cast("array<string>")


# ----------------------------------------------------------------------------
# Seeding the registry from uploaded documents
# ----------------------------------------------------------------------------


def _upload_entries(uploads: DataFrame) -> DataFrame:
    doc = jf.strict_parse(F.col("document"))
    entries = uploads.select(
        "upload_id",
        F.col("document"),
        doc.alias("doc"),
        F.when(jf.root_kind(F.col("document")) == "array", doc.try_cast("array<variant>")).alias("items"),
    )
    exploded = entries.select(
        "upload_id",
        "doc",
        "items",
        F.posexplode_outer("items").alias("pos", "item"),
    )
    et_value = F.try_variant_get(F.col("item"), "$.event_type", "variant")
    schema_value = F.try_variant_get(F.col("item"), "$.schema", "variant")
    return exploded.select(
        "upload_id",
        "pos",
        (F.col("doc").isNotNull() & F.col("items").isNotNull()).alias("doc_ok"),
        F.col("item").isNotNull().alias("has_item"),
        # A missing member has no kind at all, which must count as wrong too.
        F.coalesce(
            (jf.value_kind(F.col("item")) == "object")
            & (jf.value_kind(et_value) == "string")
            & (jf.value_kind(schema_value) == "object"),
            F.lit(False),
        ).alias("item_ok"),
        F.try_variant_get(F.col("item"), "$.event_type", "string").alias("event_type"),
        F.to_json(schema_value).alias("schema"),
    )


def invalid_uploads(uploads: DataFrame) -> DataFrame:
    """Upload ids whose document is not a JSON array of {event_type, schema} objects."""
    entries = _upload_entries(uploads)
    bad = entries.where(~F.col("doc_ok") | (F.col("has_item") & ~F.col("item_ok")))
    return bad.select("upload_id").distinct()


def seed_registry(contracts: DataFrame, uploads: DataFrame, check: bool = True) -> DataFrame:
    """The registry after applying uploads in ``upload_id`` order.

    A later entry for the same event type replaces an earlier one, within a
    document in array order; types no upload names keep their registry row.
    """
    if check:
        bad = invalid_uploads(uploads).orderBy("upload_id").limit(1).collect()
        if bad:
            raise ContractError(
                f"upload {bad[0]['upload_id']} is not a JSON array of event_type/schema objects"
            )
    entries = _upload_entries(uploads).where(F.col("item_ok"))
    latest = entries.groupBy("event_type").agg(
        F.max_by("schema", F.struct("upload_id", "pos")).alias("uploaded_schema")
    )
    merged = contracts.select("event_type", "schema").join(latest, "event_type", "full_outer")
    return merged.select(
        "event_type", F.coalesce("uploaded_schema", "schema").alias("schema")
    )
