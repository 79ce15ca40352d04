"""Load ledger rows from CSV files whose headers vary in order, spelling and extra columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from lendcurve.functions.csv_text import (
    parse_field_value,
    normalize_header_name,
    has_unclosed_quote,
    split_fields,
    unquote,
)
from lendcurve.functions.text import quoted, strip
from lendcurve.operators.cleaning import LedgerSchemaError
from lendcurve.operators.frames import with_pushdown_barrier
from lendcurve.operators.joins import MAX_BROADCAST_PATHS, salted_lookup
from lendcurve.operators.ordering import OrderedGroups
from lendcurve.schema import REQUIRED_HEADERS
from lendcurve.sources.scratch import checkpoint_rows
from lendcurve.sources.uploads import extract_export_id

# With `keep_columns`, holds a row's extra fields as (`name`, `value`) structs sorted by name.
EXTRA_FIELDS_COLUMN = "further_fields"
MAX_EXTRA_COLUMNS = 2000


def _has_all_columns() -> Column:
    return ~array_contains("layout.places", 0)


def _missing_columns() -> Column:
    headers = enumerate(REQUIRED_HEADERS.values())
    return concat_ws(
        ",", *(when(col("layout.places")[i] == 0, name) for i, name in headers)
    )


def _has_too_many_fields(fields: Column) -> Column:
    return array_size(fields) > col("layout.width")


def header_columns(records: DataFrame) -> DataFrame:
    """Return each file's header fields with their original and canonical (or trimmed) names."""
    canonical_names = map_from_arrays(
        lit([*REQUIRED_HEADERS.values()]), lit([*REQUIRED_HEADERS])
    )
    field = col("field")
    header_fields = records.filter(col("record_no") == 0).select(
        "source", posexplode(split_fields(col("record"))).alias("place", "field")
    )
    column_name = coalesce(
        try_element_at(canonical_names, normalize_header_name(field)),
        strip(unquote(field)),
    )
    return header_fields.select(
        "source",
        (col("place") + 1).alias("field_no"),
        unquote(field).alias("header"),
        column_name.alias("column_name"),
    )


def check_files(records: DataFrame) -> DataFrame:
    """Classify files as ``empty``, ``refused`` with missing columns or ``accepted`` with counts."""
    file_stats = records.groupBy("source", "layout").agg(
        F.max("record_no").alias("records"),
        count_if(_has_too_many_fields(split_fields(col("record")))).alias("overlong"),
    )
    status = when(_has_all_columns(), "accepted").when(~_has_all_columns(), "refused")
    return file_stats.select(
        "source",
        status.otherwise("empty").alias("status"),
        when(~_has_all_columns(), _missing_columns()).alias("missing_columns"),
        when(_has_all_columns(), col("records").cast("bigint")).alias("record_count"),
        when(_has_all_columns(), col("overlong")).alias("overlong_count"),
    )


class CsvLedger:
    """CSV records, parsed into fields once and checkpointed with any rejection reason.

    Short records are padded with nulls. A loan id can be any string; all-digit ids have their
    leading zeros stripped. Extra columns are concatenated into ``remark``, or stored by name in
    `EXTRA_FIELDS_COLUMN` if ``keep_columns`` is set.
    """

    def __init__(self, records: DataFrame, keep_columns: bool = False) -> None:
        is_header = col("record_no") == 0
        fields = col("fields")
        rejection_reason = (
            when(
                ~_has_all_columns(),
                concat(lit("Missing columns: "), _missing_columns()),
            )
            .when(
                ~is_header & has_unclosed_quote(element_at(fields, -1)),
                "A quote is never closed",
            )
            .when(_has_too_many_fields(fields), "More fields than the header")
        )
        candidates = records.filter(_has_all_columns() | is_header)
        split_df = with_pushdown_barrier(
            candidates.withColumn("fields", split_fields(col("record")))
        )
        field_exprs = _ledger_fields(keep_columns)
        self._fields = list(field_exprs)
        self._records = checkpoint_rows(
            split_df.withColumn("reason", rejection_reason).select(
                "source",
                col("record_no").cast("bigint"),
                "reason",
                when(col("reason").isNotNull(), col("record")).alias("record"),
                when(is_header, col("layout.named.name")).alias("names"),
                *(expr.alias(name) for name, expr in field_exprs.items()),
            )
        )
        self._loadable = self._records.filter(col("reason").isNull())

    @property
    def set_aside(self) -> DataFrame:
        """Headers of rejected files and malformed or overlong records, with rejection reasons."""
        return self._records.dropna(subset="reason").select(*self._records.columns[:4])

    @property
    def rows(self) -> DataFrame:
        """Valid records with ``source``, ``record_no`` and the seven raw ledger fields."""
        return self._loadable.filter("record_no > 0").select(
            "source", "record_no", *self._fields
        )

    def require_a_ledger_file(self) -> None:
        """Raise `LedgerSchemaError` unless at least one file was accepted."""
        if self._loadable.isEmpty():
            rejected_row = self.set_aside.first()
            detail = (
                f"{rejected_row.source}: {rejected_row.reason}"
                if rejected_row
                else "All are empty."
            )
            raise LedgerSchemaError(f"no file is a ledger. {detail}")

    def further_names(self) -> list[str]:
        """Return the sorted names of the extra columns in accepted files."""
        name_rows = (
            self._loadable.select(explode("names"))
            .distinct()
            .take(MAX_EXTRA_COLUMNS + 1)
        )
        if len(name_rows) > MAX_EXTRA_COLUMNS:
            raise LedgerSchemaError(
                f"the files have over {MAX_EXTRA_COLUMNS} further columns"
            )
        return sorted(name for (name,) in name_rows)

    def as_one_ledger(self, *places: Column) -> DataFrame:
        """Return the rows with a global ``row_seq`` and any location columns given in ``places``.

        Uploads are ordered by export id and other files by path.
        """
        file_counts = self._loadable.groupBy("source").agg(
            F.max("record_no").alias("records")
        )
        sort_keys = [extract_export_id(col("source")).asc_nulls_last(), "source"]
        ordered_files = OrderedGroups(file_counts, [], sort_keys)
        end_offsets = ordered_files.sum_so_far("end", col("records")).rows
        start_offsets = end_offsets.select(
            "source", (col("end") - col("records")).alias("start")
        )
        if ordered_files.source.count() <= MAX_BROADCAST_PATHS:
            joined_df = self.rows.join(broadcast(start_offsets), "source")
        else:
            joined_df = salted_lookup(
                self.rows, start_offsets, "source", spread_by="record_no"
            )
        row_seq = (col("start") + col("record_no")).alias("row_seq")
        return joined_df.select(row_seq, *places, *self._fields)


def with_extra_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand `EXTRA_FIELDS_COLUMN` into one output column per name. Column names may collide."""
    base_columns = [quoted(name) for name in df.columns if name != EXTRA_FIELDS_COLUMN]
    values_by_name = map_from_entries(EXTRA_FIELDS_COLUMN)
    return df.select(
        *base_columns, *(values_by_name[lit(name)].alias(name) for name in names)
    )


def _value_at(place: Column) -> Column:
    return parse_field_value(get("fields", place.cast("int") - 1))


@cache
def _ledger_fields(keep_columns: bool) -> dict[str, Column]:
    positions = col("layout.places")
    field_exprs = {
        name: _value_at(positions[index]) for index, name in enumerate(REQUIRED_HEADERS)
    }
    asset_id = trim(field_exprs["asset_id"])
    unpadded_id = regexp_replace(asset_id, r"\A(?=[0-9]++\z)0+(?=[0-9])", "")
    field_exprs["asset_id"] = when(asset_id.startswith("0"), unpadded_id).when(
        asset_id != "", asset_id
    )
    extra_exprs = (
        {EXTRA_FIELDS_COLUMN: _extra_fields_by_name()}
        if keep_columns
        else {"remark": _concat_extra_fields()}
    )
    return field_exprs | extra_exprs


def _concat_extra_fields() -> Column:
    extra_positions = col("layout.further")
    concatenated = nullif(
        array_join(transform(extra_positions, _value_at), "|"), lit("")
    )
    # Higher-order functions are interpreted, so avoid them in the common case of one extra column.
    return when(array_size(extra_positions) > 1, concatenated).otherwise(
        _value_at(get(extra_positions, 0))
    )


def _extra_fields_by_name() -> Column:
    def to_entry(column: Column) -> Column:
        return struct(
            column["name"].alias("name"), _value_at(column["place"]).alias("value")
        )

    return F.filter(
        transform("layout.named", to_entry), lambda entry: entry["value"].isNotNull()
    )
