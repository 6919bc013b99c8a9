import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from cytoweave.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from cytoweave.llm.tokenizer import Tokenizer
from cytoweave.sources.outputs import Draft
from tests.llm.support import EDGE_CASE_ROWS, make_documents_frame, frame
from tests.support import collect_sorted_tuples


def counts(spark, *rows):
    group_column_types = dict.fromkeys(
        ["source", "lang", "tokenizer_version"], "string"
    )
    return frame(spark, rows, **group_column_types, n_tokens="int64", n_bytes="int64")


def reference_token_count(file_name, text):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    if file_name.endswith(".model"):
        return len(
            sentencepiece.SentencePieceProcessor(
                os.path.join(tokenizer_dir, file_name)
            ).encode(text)
        )
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference(spark, file_name):
    rows = [
        *EDGE_CASE_ROWS[:5],
        (7, "a <|endoftext|> b </s>"),
        (7, "a <|endoftext|> b </s>"),
    ]
    docs_df = make_documents_frame(spark, rows).withColumns(
        {"source": lit(None), "lang": lit("en"), "n_tokens": lit("mine")}
    )
    expected = [
        (
            doc_id,
            reference_token_count(file_name, text or ""),
            len((text or "").encode()),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(
            count_tokens(docs_df, Tokenizer.load(file_name)),
            "doc_id",
            "n_tokens",
            "n_bytes",
        )
        == expected
    )


def test_long_character_runs_are_counted_in_chunks(spark):
    docs_df = make_documents_frame(spark, [(1, " " * 1_100_000), (2, "\x01" * 100_000)])
    assert collect_sorted_tuples(
        docs_df, Tokenizer.load("byte_bpe_50k.tiktoken").count(spark, "text")
    ) == [(100_000,), (1_100_000,)]


def test_tokenizer_version_depends_on_vocabulary():
    assert (
        Tokenizer("v.json", b"1").version
        == Tokenizer("v.json", b"1").version
        != Tokenizer("v.json", b"2").version
    )


def test_out_of_order_deltas_sum_to_final_totals(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert collect_sorted_tuples(rollup.totals()) == []
    web_row = ("web", "en", "v1", 10, 40)
    book_row = ("book", "de", "v1", 5, 20)
    null_row = (None, None, "v1", None, 0)
    rollup.commit(build_delete_deltas(counts(spark, web_row)), "early delete")
    assert collect_sorted_tuples(rollup.totals()) == [("web", "en", "v1", -1, -10, -40)]
    rollup.commit(
        build_insert_deltas(
            counts(spark, web_row, web_row, web_row, book_row, null_row)
        ),
        1,
    )
    updated_df = counts(spark, ("web", "de", "v1", 7, 21), ("web", "de", "v2", 9, 21))
    rollup.commit(build_update_deltas(counts(spark, book_row), updated_df), 2)
    rollup.commit(build_insert_deltas(counts(spark)), "empty")
    assert collect_sorted_tuples(rollup.totals()) == [
        (None, None, "v1", 1, 0, 0),
        ("web", "de", "v1", 1, 7, 21),
        ("web", "de", "v2", 1, 9, 21),
        ("web", "en", "v1", 2, 20, 80),
    ]
    assert collect_sorted_tuples(rollup.subtotals()) == [
        ("v1", 4, 27, 101),
        ("v2", 1, 9, 21),
    ]


def test_commit_is_idempotent_after_crash_and_replay(spark, tmp_path, monkeypatch):
    def fail_publish(draft, **metadata):
        raise InterruptedError

    batch_df = build_insert_deltas(counts(spark, ("web", "en", "v1", 10, 40)))
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", fail_publish)
        rollup.commit(batch_df, 1)
    restarted = TokenRollup(spark, str(tmp_path))
    assert [restarted.commit(batch_df, batch_id) for batch_id in (1, 1, 0)] == [
        True,
        False,
        False,
    ]
    assert collect_sorted_tuples(restarted.totals()) == [("web", "en", "v1", 2, 20, 80)]
