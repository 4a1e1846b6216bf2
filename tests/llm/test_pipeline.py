import string

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.cluster import checkpoint_to_shared_dir
from tillhouse.llm.corpus import DOCUMENTS
from tillhouse.schema import to_ddl

from corpus_pipeline import STAGES, remove_repeated_passages, run


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Create a data directory with cases for each stage. "Grumblewort" is a synthetic toxic term."""
    passage = prose("passage", 120)
    benchmark_item = prose("item", 30)
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **{doc_id: prose(doc_id) for doc_id in range(100, 250)},
        **{doc_id: f"{prose(doc_id)} grumblewort" for doc_id in range(300, 330)},
        **dict.fromkeys([400, 401], prose(400, 3000)),
        402: f"{prose(400, 3000)} again",
        500: f"{prose(500)} ({passage}) one",
        501: f"{prose(501)} [{passage}] two",
        600: f"{prose(600)} {benchmark_item}",
        700: prose(700, 50_000),
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(300 <= doc_id < 330)) for doc_id in texts if doc_id % 2]
    data_dir = tmp_path_factory.mktemp("planted")
    for name, table_rows, schema in [
        (
            "documents",
            [*rows, rows[10], (None, "no id", None, None, None)],
            to_ddl(DOCUMENTS.schema),
        ),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", [(1, benchmark_item)], "item_id long, text string"),
    ]:
        spark.createDataFrame(table_rows, schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, planted):
    docs, changed_ids = with_conflicting_columns(DOCUMENTS.read(spark, planted)), []
    for _, stage in STAGES[:-1]:
        input_docs, docs = docs, checkpoint_to_shared_dir(stage(spark, docs, planted))
        assert docs.dtypes == input_docs.dtypes
        changed_ids.append(
            {row[0] for row in set(values(input_docs)) - set(values(docs))}
        )
    assert changed_ids == [set(range(300, 330)), {1, 2, 401, 402}, {500, 501}, {600}]
    expected_text = f"{prose(500)} () one"
    assert values(docs.filter("doc_id = 500"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]

    pieces = STAGES[-1][1](spark, docs, planted)
    assert values(pieces.filter("piece = 0"), "doc_id") == values(docs, "doc_id")


def test_removes_only_repeated_passages_meeting_word_or_byte_threshold(spark):
    shortest_passage = " ".join(string.ascii_letters[:51])
    removed = [prose(1, 51), shortest_passage, prose(2, 150).replace(" ", "_")]
    retained = [prose(3, 50)]
    assert len(removed[0]) < 400 and len(shortest_passage) == 101
    templates = ["one ({}) two", "three [{}] four"]
    docs = make_corpus_df(
        spark,
        [
            template.format(passage)
            for passage in removed + retained
            for template in templates
        ],
    )
    expected = [
        template.format(passage)
        for passage in [""] * len(removed) + retained
        for template in templates
    ]
    assert values(remove_repeated_passages(spark, docs, "")) == [*enumerate(expected)]


def test_pipeline_handles_empty_tables(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{planted}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).count() == 0
