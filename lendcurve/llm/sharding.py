"""Reshard a stored corpus with minimal data movement.

A shard is a ``shard=<n>`` directory of Parquet files, with rows ordered by file and then by row
index. A minimum-cost flow from the old sizes to the new capacities determines how many bytes move
between shards. Each shard retains its leading rows and transfers blocks from its tail, so only the
tail files are read and rewritten, and no text is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    exists,
    lit,
    octet_length,
    replace,
    shiftright,
    struct,
    url_decode,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lendcurve.functions.text import escape_glob_path, quoted
from lendcurve.llm.flow import FlowNetwork
from lendcurve.llm.lookups import with_lookup
from lendcurve.operators.frames import union_all
from lendcurve.sources.scratch import checkpoint_rows

ROWS_PER_FILE = 100_000


class Transfer(NamedTuple):
    """Bytes to move between two shards, or to leave in place if ``origin`` equals ``target``."""

    origin: int
    target: int
    size: int


def document_size(text: Column) -> Column:
    """Return a text's UTF-8 byte length (0 if null) plus one byte for a separator."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def even_capacities(total: int, count: int) -> dict[int, int]:
    """Split ``total`` into capacities for shards 0 to ``count - 1`` that differ by at most 1."""
    return {shard: (total + count - 1 - shard) // count for shard in range(count)}


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Plan the transfers that fit ``sizes`` into ``capacities`` while moving the fewest bytes.

    A shard without a capacity is drained. If ``zones`` maps shards to racks or regions, ties
    between plans are broken by minimising cross-zone bytes. Transfers are routed through a hub per
    zone, so the network needs a few arcs per shard rather than one per pair of shards.
    """
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities.values()):
        raise ValueError(
            f"the shards hold {total} bytes, more than the new capacities together"
        )
    network = FlowNetwork("source", "sink")
    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size)
        network.add(("old", shard), ("leaving", zones.get(shard)), size, cost=2)
        network.add(("old", shard), ("new", shard), size)
    for shard, capacity in sorted(capacities.items()):
        network.add(("entering", zones.get(shard)), ("new", shard), capacity)
        network.add(("new", shard), "sink", capacity)
    for zone in dict.fromkeys(
        zones.get(shard) for shard in sorted({*sizes, *capacities})
    ):
        network.add(("leaving", zone), ("entering", zone), total)
        network.add(("leaving", zone), "between zones", total, cost=1)
        network.add("between zones", ("entering", zone), total)
    bytes_by_pair: Counter[tuple[int, int]] = Counter()
    for nodes, flow in network.cheapest_paths():
        bytes_by_pair[nodes[1][1], nodes[-2][1]] += flow
    return [
        Transfer(*shard_pair, size)
        for shard_pair, size in sorted(bytes_by_pair.items())
    ]


@dataclass(frozen=True)
class Shards:
    """A sharded corpus, described by its document schema and file manifest.

    The ``files`` manifest has ``path``, ``shard``, ``n_rows``, ``n_bytes``, and each file's
    ``first_slot`` and ``first_byte`` offsets within its shard. Save it to reopen the same shards.
    """

    schema: StructType
    files: DataFrame

    @classmethod
    def write(cls, docs: DataFrame, folder: str) -> Shards:
        """Write documents to a new directory, partitioned by ``shard``; nulls go to shard 0."""
        writer = docs.withColumn("shard", zeroifnull("shard")).write.partitionBy(
            "shard"
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
        return cls.open(docs.sparkSession, folder, docs.drop("shard").schema)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> Shards:
        """Scan a directory of shards to build its manifest, ordering each shard's files by path."""
        docs = spark.read.schema("text string, shard int").parquet(folder)
        files = docs.groupBy(_decode_file_path(docs), "shard").agg(
            F.count("*").alias("n_rows"),
            F.sum(document_size(col("text"))).alias("n_bytes"),
        )
        schema = schema or spark.read.parquet(folder).drop("shard").schema
        return cls(schema, _with_file_offsets(files, "path"))

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(self.files.groupBy("shard").sum("n_bytes").collect())

    def rows(self) -> DataFrame:
        """Read the documents with ``shard`` and ``slot``, a contiguous 0-based index per shard."""
        lookup_df = self.files.selectExpr(
            "path AS key", "struct(shard, first_slot) AS value"
        )
        joined_df = with_lookup(
            self._scan(self.files), "file", lookup_df, col("path"), "place"
        )
        slot = col("file.first_slot") + col("place")
        row = col("row").withField("shard", col("file.shard")).withField("slot", slot)
        return joined_df.select(row.alias("row")).select("row.*")

    def resharded(
        self,
        capacities: Mapping[int, int] | int,
        folder: str,
        zones: Mapping[int, Hashable] | None = None,
    ) -> Shards:
        """Reshard the corpus to the given capacities, or into a given number of equal shards.

        Changed files are written to ``folder``, which must not exist yet. Existing files are never
        modified or deleted, so the current shards stay readable and a failed run can be retried.

        Documents are assigned by their middle byte, so each boundary may be off by half a document.
        Null and empty texts have size 1, duplicate texts and rows get no special treatment, and an
        empty corpus stays empty.
        """
        sizes = self.sizes()
        if isinstance(capacities, int):
            capacities = even_capacities(sum(sizes.values()), capacities)
        transfers = plan_transfers(sizes, capacities, zones)
        if all(transfer.origin == transfer.target for transfer in transfers):
            return self
        files = checkpoint_rows(self._with_blocks(transfers))
        needs_rewrite = exists("blocks", lambda block: block["target"] != col("shard"))
        rewritten = Shards.write(self._moved(files.filter(needs_rewrite)), folder)
        manifests = files.filter(~needs_rewrite).drop("blocks"), rewritten.files
        all_files = union_all(
            df.withColumn("age", lit(generation))
            for generation, df in enumerate(manifests)
        )
        return Shards(self.schema, _with_file_offsets(all_files, "age", "first_slot"))

    def _scan(self, files: DataFrame) -> DataFrame:
        """Read each ``row`` of the given files, with its ``path`` and row index (``place``).

        The paths are collected to the driver, as they are for any file scan.
        """
        paths = [path for (path,) in files.select(escape_glob_path("path")).collect()]
        docs = files.sparkSession.read.schema(self.schema).parquet(*paths)
        row_index = docs.metadataColumn("_metadata")["row_index"]
        row = struct(*map(quoted, self.schema.names))
        return docs.select(
            row.alias("row"), _decode_file_path(docs), row_index.alias("place")
        )

    def _with_blocks(self, transfers: Sequence[Transfer]) -> DataFrame:
        """Add ``blocks`` to each file: the planned byte ranges of its shard that overlap it."""
        offsets: Counter[int] = Counter()
        blocks: dict[int, list[tuple[int, int, int]]] = {}
        for origin, target, size in sorted(
            transfers, key=lambda t: t.origin != t.target
        ):
            blocks.setdefault(origin, []).append(
                (offsets[origin], offsets[origin] + size, target)
            )
            offsets[origin] += size
        lookup_df = self.files.sparkSession.createDataFrame(
            list(blocks.items()),
            "key int, value array<struct<start long, end long, target int>>",
        )
        start = col("first_byte")
        end = col("first_byte") + col("n_bytes")
        overlapping = F.filter(
            "blocks", lambda block: (block["start"] < end) & (block["end"] > start)
        )
        joined_df = with_lookup(
            self.files, "blocks", lookup_df, col("shard"), spread_by="path"
        )
        return joined_df.withColumn("blocks", overlapping)

    def _moved(self, files: DataFrame) -> DataFrame:
        """Read the rows of the changed files and assign each its new ``shard``."""
        whole_files = files.filter("size(blocks) = 1")
        split_files = files.filter("size(blocks) > 1")
        row_ranges = whole_files.selectExpr(
            "path", "0L AS first", "blocks[0].target AS target"
        )
        row_ranges = row_ranges.unionByName(
            _find_target_row_ranges(self._scan(split_files), split_files)
        )
        lookup_df = row_ranges.groupBy(col("path").alias("key")).agg(
            collect_list(struct("first", "target")).alias("value")
        )
        joined_df = with_lookup(
            self._scan(files), "runs", lookup_df, col("path"), spread_by="place"
        )
        target = array_max(
            F.filter("runs", lambda row_range: row_range["first"] <= col("place"))
        )["target"]
        return joined_df.select(
            col("row").withField("shard", target).alias("row")
        ).select("row.*")


def _find_target_row_ranges(scanned_df: DataFrame, files: DataFrame) -> DataFrame:
    """Find the ``first`` row index per file and ``target``. Shuffles row sizes, not texts."""
    size = col("size")
    cumulative_size = F.sum(size).over(Window.partitionBy("path").orderBy("place"))
    row_sizes = scanned_df.select(
        "path", "place", document_size(col("row.text")).alias("size")
    )
    joined_df = row_sizes.withColumn(
        "middle", cumulative_size - size + shiftright(size, 1)
    ).join(files, "path")
    midpoint = col("first_byte") + col("middle")
    target = F.filter("blocks", lambda block: midpoint < block["end"])[0]["target"]
    return joined_df.groupBy("path", target.alias("target")).agg(
        F.min("place").alias("first")
    )


def _decode_file_path(df: DataFrame) -> Column:
    """Return each row's decoded file path. Spark URL-encodes it but leaves plus signs literal."""
    encoded = df.metadataColumn("_metadata")["file_path"]
    return url_decode(replace(encoded, lit("+"), lit("%2B"))).alias("path")


def _with_file_offsets(files: DataFrame, *order: str) -> DataFrame:
    preceding = (
        Window.partitionBy("shard")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return checkpoint_rows(
        files.select(
            "path",
            "shard",
            "n_rows",
            "n_bytes",
            zeroifnull(F.sum("n_rows").over(preceding)).alias("first_slot"),
            zeroifnull(F.sum("n_bytes").over(preceding)).alias("first_byte"),
        )
    )
