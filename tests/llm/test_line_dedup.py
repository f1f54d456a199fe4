"""Tests for line deduplication, using hand-computed cases and Python and SQL reference implementations."""

from collections import defaultdict
from hashlib import sha256

from stationcast.llm import queries
from stationcast.llm.line_dedup import drop_common_lines
from stationcast.llm.queries_sql import LINE_DEDUP_SQL
from tests.duck import assert_matches_sql
from tests.llm.support import collect_by_id, make_corpus, read_sample_texts

BOILERPLATE_LINE = "all rights reserved."


def reference_line_dedup(texts):
    lines_by_doc = {
        doc_id: (text or "").encode().split(b"\n") for doc_id, text in texts.items()
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[line.strip().lower()].add(doc_id)
    last_doc_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key.decode()) >= 20 and len(ids) >= 3
    }
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line
            for line in lines
            if last_doc_by_line.get(line.strip().lower(), doc_id) == doc_id
        ]
        yield doc_id, (
            len(lines),
            len(lines) - len(kept_lines),
            sha256(b"\n".join(kept_lines)).hexdigest(),
        )


def test_keeps_common_line_only_in_last_document(spark):
    texts = [
        f"a\n{BOILERPLATE_LINE}\nb\n{BOILERPLATE_LINE}",
        f"\t {BOILERPLATE_LINE.upper()}\r",
        f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}",
        None,
        "",
        "x\n",
    ]
    assert collect_by_id(
        drop_common_lines(make_corpus(spark, texts)), "text", "n_lines", "n_dropped"
    ) == {
        0: ("a\nb", 4, 2),
        1: ("", 1, 1),
        2: (texts[2], 3, 0),
        3: (None, 1, 0),
        4: ("", 1, 0),
        5: ("x\n", 2, 0),
    }


def test_keeps_short_lines_rare_lines_and_non_ascii_variants(spark):
    short_line = "🙂" * 19
    rare_line = "held by two documents only"
    texts = [
        f" {short_line} \n{rare_line}\n{rare_line}\né{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        f"{short_line}\n{rare_line}\né{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        f"{short_line}\nÉ{BOILERPLATE_LINE}\n\u00a0{BOILERPLATE_LINE}",
    ]
    assert collect_by_id(drop_common_lines(make_corpus(spark, texts)), "text") == dict(
        enumerate(texts)
    )


def test_handles_skewed_line_and_very_long_document(spark, no_broadcast):
    long_text = "\n".join(
        f"{BOILERPLATE_LINE}\nline {number}" for number in range(50_000)
    )
    result = collect_by_id(
        drop_common_lines(make_corpus(spark, [long_text, *[BOILERPLATE_LINE] * 2000])),
        "text",
    )
    assert result.pop(0) == long_text.replace(f"{BOILERPLATE_LINE}\n", "")
    assert result == {**dict.fromkeys(range(1, 2000), ""), 2000: BOILERPLATE_LINE}


def test_report_matches_reference_and_sql_without_python_udfs(spark, medium_dir):
    report_df = queries.line_dedup(spark, medium_dir)
    assert collect_by_id(report_df, "n_lines", "n_dropped", "kept_sha256") == dict(
        reference_line_dedup(read_sample_texts(medium_dir))
    )
    assert assert_matches_sql(report_df, medium_dir, LINE_DEDUP_SQL) > 0
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
