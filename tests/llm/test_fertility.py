"""Tests for fertility metrics and base counts against a Python reference, and band filtering on synthetic texts."""

import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from eventferry.llm.fertility import (
    PieceVocabulary,
    RankVocabulary,
    fit_bands,
    apply_fertility_checks,
    measure_texts,
)
from eventferry.llm.jobs import PIECE_MODEL, RANK_MODEL
from eventferry.llm.pieces import read_vocabulary_file
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def vocabularies():
    return [
        PieceVocabulary("pieces", read_vocabulary_file(PIECE_MODEL)),
        RankVocabulary("ranks", read_vocabulary_file(RANK_MODEL)),
    ]


def reference_text_counts(text):
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(text_words, text_words[1:], text_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(text_words),
        len("".join(text_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_whole_text_tokenization(spark, vocabularies, sample_dir):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary_file(PIECE_MODEL)
    )
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    rows += [
        *make_edge_case_documents(),
        (1, "a\n \n \na\r\na\n\na"),
        (2, "x x x x"),
        (3, "\xa0" * 1_100_000 + "a"),
    ]
    for row in measure_texts(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), vocabularies
    ).collect():
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_text_counts(row.text)
        if "▁" not in (row.text or ""):
            ids = reference_tokenizer.encode(" ".join(words(row.text)))
            entropy = -sum(
                n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
            )
            expected = [
                row.word_chars / (len(ids) or 1),
                sum(map(reference_tokenizer.is_byte, ids)) / (len(ids) or 1),
                entropy,
            ]
            equal_pairs = sum(n * (n - 1) for n in Counter(ids).values())
            expected.append(
                math.log2((len(ids) * (len(ids) - 1) + 1) / (equal_pairs + 1))
            )
            assert [
                row.fertility[name] for name in vocabularies[0].measures
            ] == pytest.approx(expected)


def test_script_detection_and_byte_level_fallback_share(spark, vocabularies):
    texts = ["plain words", "слово и word", "字字 a", "12 … 😀", "ᚠᚢᚦ"]
    rows = (
        measure_texts(
            spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA), vocabularies
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.script for row in rows] == ["Latin", "Cyrillic", "Han", "None", "Other"]
    assert (
        rows[0].fertility["ranks_fallback_share"] == 0
        and rows[4].fertility["ranks_fallback_share"] > 0.8
    )


def test_fits_bands_per_language_with_script_fallback_for_rare_languages(
    spark, vocabularies
):
    rng = random.Random(1)
    diacritics = str.maketrans("ao", "ǟǭ")
    rows = [
        ("clean", "aa", generate_prose(rng, rng.randint(60, 900))) for _ in range(200)
    ]
    rows += [
        ("clean", "bb", generate_prose(rng, rng.randint(60, 900)).translate(diacritics))
        for _ in range(40)
    ]
    # Synthetic junk text.
    encoded = " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(100))
    rows += [
        ("clean", None, generate_prose(rng, 200)),
        ("encoded", "rare", encoded),
        ("short", "aa", generate_prose(rng, 49)),
    ]
    rows += [
        ("garbled", "aa", generate_prose(rng, 200).translate(diacritics)),
        ("null", None, None),
    ]
    rows += [
        ("filler", "aa", " ".join(rng.choices(generate_prose(rng, 9).split(), k=90)))
    ]
    docs_df = spark.createDataFrame(
        rows, "cohort string, lang string, text string"
    ).withColumn("kept", lit("old"))
    metrics_df = measure_texts(docs_df, vocabularies).cache()
    results = apply_fertility_checks(metrics_df, fit_bands(metrics_df)).collect()
    failures = {
        row.cohort: (row.base_failed, row.out_of_band)
        for row in results
        if not row.kept
    }
    assert failures.keys() == {"encoded", "short", "garbled", "null", "filler"}
    assert [
        name for name, (base_failed, _) in sorted(failures.items()) if base_failed
    ] == ["null", "short"]
    assert "pieces_chars_per_token" in failures["encoded"][1]
    assert "pieces_fallback_share" in failures["garbled"][1]
    assert "pieces_entropy" in failures["filler"][1]


@pytest.mark.parametrize("n_edits", [0, 3])
def test_heavily_duplicated_junk_does_not_widen_bands(spark, vocabularies, n_edits):
    rng = random.Random(3)
    # Synthetic junk text.
    junk = [
        " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(100))
        for _ in range(10)
    ]
    texts = [generate_prose(rng, rng.randint(60, 400)) for _ in range(190)] + junk
    texts += [apply_random_edits(rng, junk[0], n_edits) for _ in range(100)]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).withColumn(
        "lang", lit("aa")
    )
    metrics_df = measure_texts(docs_df, vocabularies).drop("text").cache()
    results = (
        apply_fertility_checks(metrics_df, fit_bands(metrics_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [True] * 190 + [False] * 110
    fitted_bands = [
        fit_bands(metrics_df, min_texts=n).filter(col("cohort") == "Latin/aa")
        for n in (200, 201)
    ]
    assert [bands_df.isEmpty() for bands_df in fitted_bands] == [False, True]


@pytest.mark.parametrize("n_letterless", [2, 40])
def test_rejects_letterless_and_rare_script_junk_but_keeps_prose(
    spark, vocabularies, n_letterless
):
    rng = random.Random(4)

    def generate_noise(min_char, max_char):
        return " ".join(
            "".join(chr(rng.randint(ord(min_char), ord(max_char))) for _ in range(6))
            for _ in range(80)
        )

    # Synthetic junk text and sentences.
    junk = [
        generate_noise(*bounds)
        for bounds in ["09", "!/"] * n_letterless + ["Az", "Ѐӿ", "一鿿", "𒀀𒌀"]
    ]
    sentences = [
        "Sáng nay chúng tôi đi chợ mua rau và trái cây, sau đó về nhà nấu bữa trưa cho cả gia đình. Buổi chiều "
        "trời mưa to nên mọi người ngồi đọc sách, uống trà rồi kể chuyện ngày xưa.",
        "Сегодня утром мы пошли на рынок за овощами и фруктами, а потом вернулись домой готовить обед.",
        "आज सुबह हम सब्ज़ी और फल खरीदने बाज़ार गए और फिर खाना बनाने घर लौट आए",
        "ዛሬ ጠዋት አትክልትና ፍራፍሬ ለመግዛት ወደ ገበያ ሄድን ከዚያም ወደ ቤት ተመለስን",
    ]
    clean = [" ".join(rng.choices(sentence.split(), k=60)) for sentence in sentences]
    metrics_df = measure_texts(
        spark.createDataFrame(list(enumerate(clean + junk)), DOCUMENT_SCHEMA),
        vocabularies,
    ).cache()
    results = (
        apply_fertility_checks(metrics_df, fit_bands(metrics_df))
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True] * len(clean) + [False] * len(junk)


def test_handles_manual_bands_missing_bands_and_empty_input(spark, vocabularies):
    metrics_df = measure_texts(
        spark.createDataFrame(
            [(1, generate_prose(random.Random(2), 80))] * 2, DOCUMENT_SCHEMA
        ),
        vocabularies,
    ).cache()
    entropy = metrics_df.first().fertility["ranks_entropy"]

    def get_kept_flags(lower_bound):
        bands = [("Latin", "ranks_entropy", lower_bound, None)]
        bands = spark.createDataFrame(
            bands, "cohort string, measure string, low double, high double"
        )
        return [row.kept for row in apply_fertility_checks(metrics_df, bands).collect()]

    assert (get_kept_flags(entropy), get_kept_flags(entropy + 0.01)) == (
        [True, True],
        [False, False],
    )
    assert [
        row.kept
        for row in apply_fertility_checks(metrics_df, fit_bands(metrics_df)).collect()
    ] == [True, True]
    assert (
        apply_fertility_checks(
            metrics_df.limit(0), fit_bands(metrics_df.limit(0))
        ).collect()
        == []
    )
