"""Action-plan sources: REST payloads of action objects and raw lines of
``;``-separated CSV exports, merged into one cleaned action-plan table.

CSV lines are split with one quote-aware regular expression
(``regexp_extract_all``), and each file's header is joined back to its data
lines, so files with different header dialects are parsed in one distributed
pass without a per-file driver loop.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions import ascii_header_key, collapse_whitespace, parse_register_timestamp, slugify

# Canonical action-plan columns and the header spellings that map to them;
# a canonical name always matches itself.
PLAN_HEADER_ALIASES = {
    "plant": ("PLANT",),
    "plan_id": ("PLAN", "PLAN_ID"),
    "objective": ("OBJECTIVE", "GOAL"),
    "action": ("ACTION",),
    "owner": ("OWNER", "PERSONINCHARGE"),
    "status": ("STATUS",),
    "due_date": ("DUE_DATE", "DEADLINE"),
    "completion_date": ("COMPLETION_DATE", "CONCLUSION"),
    "updated_at": ("UPDATED_AT", "UPDATE"),
}
PLAN_TARGETS = tuple(PLAN_HEADER_ALIASES)
PLAN_COLUMNS = PLAN_TARGETS + ("data_source",)
PLAN_DATE_COLUMNS = ("due_date", "completion_date", "updated_at")
UNKNOWN_PLAN = "unknown"
# Where an action row came from; NULL in the rows of the other source.
LINEAGE = {"batch_id": "long", "fetched_at": "timestamp", "element_pos": "int", "file_name": "string", "line_no": "int"}

# Keys of one action object in a REST payload.
PLAN_RECORD_SCHEMA = ("struct<plan_id:string, description:string, action:string, owner:string, "
                      "status:string, due_date:string, completion_date:string, created_at:string>")

# One field of a ';' line after a leading ';': a closed quoted field, an open
# quoted field running to the end of the line, or plain text.
# The possessive repeats neither backtrack nor recurse, however long a field is.
_FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+)*+$|[^;]*)'
_CLOSED_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'


def split_fields(line: Column | str) -> Column:
    """Raw fields of a ``;`` line, quotes still in place."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD_PATTERN), 1)


def field_text(field: Column) -> Column:
    """The text of a raw field without its quotes (``""`` is a literal
    quote); ``''`` is NULL."""
    closed = field.rlike(_CLOSED_QUOTED)
    opened = field.startswith('"') & ~closed
    text = (F.when(closed, F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"'))
            .when(opened, F.regexp_replace(field.substr(F.lit(2), F.length(field)), '""', '"'))
            .otherwise(field))
    return F.when(text != "", text)


def unquote(field: Column) -> Column:
    """As :func:`field_text`, with outer spaces trimmed."""
    text = F.trim(field_text(field))
    return F.when(text != "", text)


def clean_fields(fields: Column) -> Column:
    return F.transform(fields, lambda x: unquote(x))


def header_target(key: Column) -> Column:
    """Canonical target of a header matching key, NULL when unmapped."""
    expr = None
    for target, aliases in PLAN_HEADER_ALIASES.items():
        cond = key.isin(*{a for a in (*aliases, target.upper())})
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def csv_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of every file: its raw header fields and, per position, the
    canonical target (a later position mapping to the same target wins)."""
    hdr = (lines.filter(F.col("line_no") == 1)
           .select("file_name", clean_fields(split_fields("line")).alias("headers"),
                   split_fields("line").alias("raw_headers")))
    hdr = hdr.withColumn("targets", F.transform("headers", lambda h: header_target(ascii_header_key(h))))
    n = F.size("targets")
    positions = {}
    for t in PLAN_TARGETS:
        last = F.array_position(F.reverse("targets"), F.lit(t))
        positions[f"pos_{t}"] = F.when(last > 0, n - last + 1).cast("int")
    return hdr.withColumns(positions)


def csv_plan_records(lines: DataFrame) -> DataFrame:
    """Data lines of the CSV exports mapped onto the canonical columns.

    Empty lines are skipped; a short line gets NULL for its missing fields
    and extra fields are ignored. Lineage columns ``file_name`` and
    ``line_no`` are kept.
    """
    hdr = csv_headers(lines).select("file_name", *[f"pos_{t}" for t in PLAN_TARGETS])
    data = (lines.filter((F.col("line_no") > 1) & ~_is_blank(F.col("line")))
            .select("file_name", "line_no", clean_fields(split_fields("line")).alias("fields")))
    joined = data.join(hdr, "file_name", "inner")
    return joined.select(
        *[F.when(F.col(f"pos_{t}").isNotNull(), F.try_element_at("fields", F.col(f"pos_{t}"))).alias(t)
          for t in PLAN_TARGETS],
        F.lit("CSV").alias("data_source"),
        "file_name", "line_no")


def api_plan_records(pages: DataFrame) -> DataFrame:
    """Action objects of 200 responses, one row per array element.

    Elements are parsed one by one, so a stray scalar element does not void
    its neighbours. Lineage columns ``batch_id``, ``fetched_at`` and
    ``element_pos`` are kept.
    """
    ok = pages.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    elems = ok.select("batch_id", "source_unit", "fetched_at",
                      F.posexplode(F.from_json("body", "array<string>")).alias("element_pos", "element"))
    parsed = elems.withColumn("rec", F.from_json(F.col("element"), PLAN_RECORD_SCHEMA))
    parsed = parsed.filter(F.col("element").startswith("{") & F.col("rec").isNotNull())
    return parsed.select(
        F.col("source_unit").alias("plant"),
        F.col("rec.plan_id").alias("plan_id"),
        F.col("rec.description").alias("objective"),
        F.col("rec.action").alias("action"),
        F.col("rec.owner").alias("owner"),
        F.col("rec.status").alias("status"),
        F.col("rec.due_date").alias("due_date"),
        F.col("rec.completion_date").alias("completion_date"),
        F.col("rec.created_at").alias("updated_at"),
        F.lit("API").alias("data_source"),
        "batch_id", "fetched_at", "element_pos")


def clean_plans(df: DataFrame) -> DataFrame:
    """Whitespace-collapse owner and status, default the plan id, parse the
    three dates by the register date rule."""
    return df.withColumns({
        "owner": collapse_whitespace("owner"),
        "status": collapse_whitespace("status"),
        "plan_id": F.coalesce(F.col("plan_id"), F.lit(UNKNOWN_PLAN)),
        **{c: parse_register_timestamp(c) for c in PLAN_DATE_COLUMNS},
    })


def action_plan_lineage(pages: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """Cleaned action rows of every source that loaded, with lineage columns
    (``batch_id, fetched_at, element_pos`` for REST, ``file_name, line_no``
    for CSV). Raises when no source is given."""
    parts = []
    if pages is not None:
        parts.append(api_plan_records(pages))
    if lines is not None:
        parts.append(csv_plan_records(lines))
    if not parts:
        raise ValueError("no action-plan source loaded")
    merged = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    missing = {c: kind for c, kind in LINEAGE.items() if c not in merged.columns}
    return clean_plans(merged.withColumns({c: F.lit(None).cast(kind) for c, kind in missing.items()}))


def action_plan_ingest(pages: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """REST and CSV action records as one cleaned table; duplicates kept."""
    return action_plan_lineage(pages, lines).select(*PLAN_COLUMNS)


def csv_header_mapping(lines: DataFrame) -> DataFrame:
    """Per export file and header position: the raw header, its snake-cased
    name, the canonical column it feeds (NULL when unmapped or shadowed by a
    later header with the same target) and the file's data line count."""
    hdr = csv_headers(lines)
    per_pos = hdr.select("file_name", F.posexplode("raw_headers").alias("pos0", "header"),
                         *[f"pos_{t}" for t in PLAN_TARGETS], "targets")
    target = F.element_at("targets", F.col("pos0") + 1)
    winner = None
    for t in PLAN_TARGETS:
        cond = (target == t) & (F.col(f"pos_{t}") == F.col("pos0") + 1)
        winner = F.when(cond, F.lit(t)) if winner is None else winner.when(cond, F.lit(t))
    counts = (lines.filter((F.col("line_no") > 1) & ~_is_blank(F.col("line")))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines")))
    out = per_pos.select(
        "file_name", (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("header"), slugify("header").alias("snake_name"), winner.alias("canonical"))
    return (out.join(counts, "file_name", "left")
            .select("file_name", "position", "header", "snake_name", "canonical",
                    F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines")))


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines with the reason: ``open_quote`` when a quoted
    field never closes, else ``field_count`` when the field count differs
    from the header's. Well-formed and empty lines produce no row."""
    expected = (lines.filter(F.col("line_no") == 1)
                .select("file_name", F.size(split_fields("line")).cast("int").alias("expected")))
    data = (lines.filter((F.col("line_no") > 1) & ~_is_blank(F.col("line")))
            .select("file_name", "line_no", "line", split_fields("line").alias("raw")))
    open_quote = F.exists("raw", lambda x: x.startswith('"') & ~x.rlike(_CLOSED_QUOTED))
    checked = data.join(expected, "file_name", "inner").select(
        "file_name", "line_no", "line", "expected", F.size("raw").cast("int").alias("fields"),
        open_quote.alias("open_quote"))
    reason = (F.when(F.col("open_quote"), F.lit("open_quote"))
              .when(F.col("fields") != F.col("expected"), F.lit("field_count")))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "fields", "expected", "line"))
