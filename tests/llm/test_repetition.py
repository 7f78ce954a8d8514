"""Test repetition metrics and filter verdicts against a pure-Python reference."""

import random
import re
from collections import Counter

from stopwise.llm.queries import read_table, repetition_verdicts
from stopwise.llm.repetition import RepetitionRules, drop_repetitive, repetition_report
from tests.llm.corpus import documents, random_words
from tests.support import get_physical_plan, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = Counter(
        line for line in (text or "").split("\n") if WORD_PATTERN.search(line)
    )

    def get_repeated_ngram_words(n: int, top_only: bool = False) -> list[str]:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        repeated = {
            ngram
            for ngram, count in Counter(ngrams).most_common(1 if top_only else None)
            if count > 1
        }
        positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in repeated
            for k in range(n)
        }
        return [words[position] for position in positions]

    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": lines.total() - len(lines),
        "n_repeat_words": len(get_repeated_ngram_words(3)),
        "n_lines": lines.total(),
        "dup_line_chars": sum(
            (n - 1) * len("".join(WORD_PATTERN.findall(line)))
            for line, n in lines.items()
        ),
        **{
            f"top_{n}gram_chars": len(
                "".join(get_repeated_ngram_words(n, top_only=True))
            )
            for n in (2, 3, 4)
        },
        **{
            f"dup_{n}gram_chars": len("".join(get_repeated_ngram_words(n)))
            for n in range(5, 11)
        },
    }
    return metrics | {
        "base_failed": len(words) < 50 or 2 * metrics["n_repeat_words"] > len(words)
    }


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    pieces = [
        "a ",
        "a ",
        "bb ",
        "é😀 ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<>",
        " ",
        "\x00",
        "\x1c",
        " ",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 150))) for _ in range(400)]
    texts += [
        None,
        "",
        " \n \n",
        "x y z",
        "x y z",
        "a " * 70,
        " ".join(random_words(1, 60_000) * 2),
    ]
    report_df = repetition_report(documents(spark, [*enumerate(texts), (0, texts[0])]))
    assert "Exchange" not in get_physical_plan(report_df)
    rows = collect_rows(report_df)
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.items() >= brute_force(texts[row["doc_id"]]).items()


def test_report_lists_violated_rules(spark):
    def get_violations(words: list[str]) -> set[str]:
        return set(repetition_report(documents(spark, [(None, words)])).first().broken)

    assert get_violations(random_words(1, 50)) == set() and get_violations(
        random_words(1, 49)
    ) == {"base"}
    assert get_violations(random_words(1, 90) + ["#" * 9]) == set() and get_violations(
        random_words(1, 90) + ["#" * 10]
    ) == {"n_symbols"}
    assert get_violations(random_words(1, 90) + ["\nhome\nhome\nhome"]) == {
        "n_dup_lines"
    }
    assert (
        get_violations(random_words(2, 10) + random_words(1, 180) + random_words(2, 10))
        == set()
    )
    assert get_violations(
        random_words(2, 10) + random_words(1, 179) + random_words(2, 10)
    ) == {"dup_10gram_chars"}
    assert get_violations(
        [word for item in random_words(1, 30) for word in ("buy", "now", item)]
    ) == {"top_2gram_chars"}


def test_filter_preserves_passing_rows_and_accepts_custom_thresholds(spark):
    docs = documents(
        spark,
        [
            *[(1, random_words(1, 60))] * 2,
            (None, random_words(2, 9)),
            (3, "spam " * 99),
            (4, None),
        ],
    )
    assert collect_rows(drop_repetitive(docs)) == collect_rows(docs.where("doc_id = 1"))
    lenient_rules = RepetitionRules(
        min_words=5, top_gram_limits={}, duplicated_gram_limits={12: 0.5}
    )
    assert [row.doc_id for row in drop_repetitive(docs, lenient_rules).collect()] == [
        1,
        1,
        None,
    ]


def test_handles_empty_input_and_null_text(spark):
    assert repetition_report(documents(spark, [])).collect() == []
    assert not repetition_report(documents(spark, [(1, None)])).first().kept


def test_job_matches_brute_force_and_keeps_high_quality_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(repetition_verdicts(spark, data_dir))
    }
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        expected = brute_force(texts[doc_id])
        assert all(row[name] == expected[name] for name in row.keys() & expected.keys())
        assert not (row["kept"] and row["base_failed"])
    high_quality = [
        rows_by_id[row.doc_id]
        for row in read_table(spark, data_dir, "labels").where("quality = 1").collect()
    ]
    assert (
        sum(row["kept"] for row in high_quality)
        >= 0.95 * sum(not row["base_failed"] for row in high_quality)
        > 0
    )
