"""Tests that benchmark overlaps match the reference SQL and offsets index the original text."""

from __future__ import annotations

from random import Random

from lendcurve.llm import queries
from lendcurve.llm.decontamination import drop_contaminated, find_overlaps
from lendcurve.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import make_documents_df
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def write_overlapping_tables(data_dir) -> str:
    """Write synthetic tables with a tiny vocabulary so n-grams overlap, nest and recur across items."""
    rng = Random(11)

    def generate_text(num_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é\n", "b_"], k=num_words))

    items = [(n, generate_text(rng.choice([4, 9, 10, 11, 30]))) for n in range(5, 25)]
    edge_case_items = [
        (1, None),
        (2, "?!"),
        (None, "one TWO three"),
        (5, generate_text(12)),
        items[0],
    ]
    docs = [(100 + n, generate_text(rng.randint(0, 60))) for n in range(120)]
    return corpus.write_tables(
        data_dir, corpus.edge_case_rows() + docs + items, items + edge_case_items
    )


def test_overlaps_match_reference_sql(spark, small_dir, tmp_path):
    for data_dir in (small_dir, write_overlapping_tables(tmp_path)):
        corpus.assert_report_matches_sql(spark, queries.benchmark_overlap, data_dir)


def test_multiple_automata_match_single_automaton(spark, tmp_path):
    data_dir = write_overlapping_tables(tmp_path)
    docs = corpus.with_conflicting_columns(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark")
    assert_same_rows(
        find_overlaps(docs, items, max_pattern_bytes=1000), find_overlaps(docs, items)
    )


def test_span_offsets_index_original_text(spark):
    # A synthetic question and answer.
    items = spark.createDataFrame(
        [(7, "who wrote déjà vu", "ann lee")], ["item_id", "q", "a"]
    )
    text = "😀 ... WHO  wrote: 'déjà-vu'? Not joann lee, but\nAnn Lee."
    result = find_overlaps(
        make_documents_df(spark, [(1, text)]), items, item_texts=["q", "a"]
    ).first()
    passages = [text[span.start : span.end] for span in result.hit_spans]
    assert passages == ["WHO  wrote: 'déjà-vu", "Ann Lee"]
    assert (result.n_hit, result.item_ids) == (6, ["7"])


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark, capsys):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, corpus.edge_case_rows())
    )
    clean_df = drop_contaminated(
        docs, spark.createDataFrame([(1, "two three")], ITEMS_SCHEMA)
    )
    assert_same_rows(clean_df, docs.filter("NOT doc_id <=> 4"))
    plan = corpus.get_query_plan(clean_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert find_overlaps(make_documents_df(spark, [(1, "a b")]), empty_items).first()[
        -4:
    ] == (2, 0, [], [])
    assert find_overlaps(make_documents_df(spark, []), empty_items).isEmpty()
