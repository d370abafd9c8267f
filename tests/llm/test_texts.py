"""Operators on single texts: pieces, token counts, languages and repeated passages."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken

from riverbed.llm import language, passages, pieces, token_counts

TEXTS = [None, "", " ", "  a   b ", "\n\ta b\r\n", "x▁y ▁", "<s> a </s>", "ﬁ é 漢字 \U0001f600\u200b", "a\x00b", "word " * 20_000,
         "z" * 5000, "Des mots, déjà vus; words seen.\nagain and again"]


def test_pieces_equal_the_library(write_documents, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    docs = write_documents([(i, t) for i, t in enumerate(TEXTS)] + [(None, "a"), (1, "a")])
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id != 1}
    rows = pieces.encode_documents(docs, model).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in (r for r in rows if r.doc_id != 1):
        ids = whole.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == whole.decode(ids)
        assert row.n_tokens == len(ids)


def test_the_word_table_starts_anew_when_full(vocabulary):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        table = pieces.WordTable(f.read(), max_chars=5)
    first = list(table.encode(["some words here"]))
    assert list(table.encode(["other ones"])) and list(table.encode(["some words here"])) == first


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up_to_the_whole_text(write_documents, vocabulary, rule):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("whole", pat_str=token_counts.SPLIT_PATTERN,
                                 mergeable_ranks=token_counts.read_ranks(ranks), special_tokens={})
    docs = write_documents([(i, t) for i, t in enumerate(TEXTS)])
    rows = token_counts.count_tokens(docs, ranks, rule=rule).collect()
    counted = Counter()
    for row in rows:
        counted[row.doc_id] += row.n_tokens
        assert (TEXTS[row.doc_id] or "")[row.start:row.end].count("\n") <= 1
    assert {i: counted[i] for i in range(len(TEXTS))} == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(TEXTS)}


def test_sections_against_single_tokens(write_documents, vocabulary):
    ranks = token_counts.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("whole", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {1: "one two\n\n\nthree é漢\n four", 2: "\n\n a\n", 3: "漢字\n" * 9, 4: None}
    expected = Counter()
    for i, text in texts.items():
        starts = token_counts.paragraph_starts(text or "")
        expected.update({(i, s): 0 for s in range(len(starts))})
        at = 0
        for token in encoding.encode_ordinary(text or ""):
            # The character whose bytes the token begins in, and the last section that begins by then.
            char = len((text.encode()[:at + 1]).decode(errors="ignore"))
            char -= text.encode()[:at + 1].decode(errors="ignore") == text.encode()[:at + 1].decode(errors="replace")
            expected[i, max(s for s, start in enumerate(starts) if start <= char)] += 1
            at += len(encoding.decode_single_token_bytes(token))
    rows = token_counts.count_tokens(write_documents(list(texts.items())), vocabulary("byte_bpe_50k.tiktoken")).collect()
    assert {(r.doc_id, r.section): r.n_tokens for r in rows} == expected


def test_token_counts_of_a_column(spark, write_documents, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    docs = write_documents([(i, t) for i, t in enumerate(TEXTS)])
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    found = docs.select("doc_id", "text", pieces.token_count(spark, docs.text, model, max_words=3).alias("n")).collect()
    assert [r.n for r in found] == [len(whole.encode(r.text or "")) for r in found]


def test_tokens_that_cross_sections_follow_the_rule():
    tokens, sections = np.array([2, 5, 1]), np.array([3, 3, 2])  # the second token covers bytes 2 to 6
    assert token_counts.attribute(tokens, sections, "first").tolist() == [2, 0, 1]
    assert token_counts.attribute(tokens, sections, "last").tolist() == [1, 0, 2]
    assert token_counts.attribute(tokens, sections, "most").tolist() == [1, 1, 1]


def all_segmentations(word, probs):
    if not word:
        return 1.0
    return sum(p * all_segmentations(word[len(piece):], probs) for piece, p in probs.items() if word.startswith(piece))


def test_words_sum_over_all_segmentations():
    vocabulary = ["▁", "a", "b", "ab", "▁a", "ba", "aba"]
    probs = np.array([[0.2, 0.1], [0.2, 0.3], [0.1, 0.1], [0.2, 0.1], [0.1, 0.2], [0.1, 0.1], [0.05, 0.05], [0.01, 0.02]])
    model = language.PieceModel(["x", "y"], vocabulary, probs)
    words = ["a", "abab", "bbaba", "ac", "ab" * 300]
    scores = model.word_scores(words, cells=10)
    for word, row in zip(words[:4], scores):
        for i in range(2):
            table = dict(zip([*vocabulary, "c"], probs[:, i]))
            assert row[i] == pytest.approx(np.log(all_segmentations("▁" + word, table)))
    assert np.isfinite(scores).all() and scores[4, 0] < -100


def test_languages_of_held_out_documents(spark, tables_dir, vocabulary):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = language.fit_pieces(docs.where(~language.held_out()), vocabulary("piece_bpe_32k.model"), per_language=60)
    held = docs.where(language.held_out())
    rows = language.identify(held, model).join(held, "doc_id").collect()
    right = sum(r.lang_pred == r.lang for r in rows)
    assert len(rows) > 200 and right / len(rows) > 0.99


def test_copies_teach_no_more_than_one_text(write_documents, prose, vocabulary):
    texts = [(i, prose(i, 2), "ab"[i % 2]) for i in range(80)]
    copies = [(100 + i, *texts[i % 40][1:]) for i in range(400)]
    once, often = (language.fit_pieces(write_documents(rows), vocabulary("piece_bpe_32k.model"), per_language=20)
                   for rows in (texts, texts + copies))
    assert np.array_equal(once.probs, often.probs)
    assert once.probs.max() > 2 * once.probs.min()  # something was learned


def test_texts_without_letters_have_no_language(write_documents, vocabulary):
    docs = write_documents([(1, "der und die", "de"), (2, "the and of", "en"), (3, None, "en"), (4, "12 %", "en"),
                            (5, "the the", None), (None, "die die"), (6, "the" * 9000)])
    model = language.fit_pieces(docs, vocabulary("piece_bpe_32k.model"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert found[3] == found[4] == ("und", 0.0)
    assert found[5][0] == "en" and found[None][0] == "de" and 0.5 < found[5][1] <= 1
    assert language.identify(docs.limit(0), model).count() == 0


def test_signs_are_no_letters():
    assert language.words_of("½ a²b ① Ⅷ Ça_va 3x") == ["a", "b", "ça", "va", "x"]


def test_a_very_long_word_among_many(vocabulary):
    words = ["x" * 100_000, *(f"w{'ab'[i % 2]}{'cdefg'[i % 5] * (i % 9)}" for i in range(8000))]
    model = language.PieceModel(["x"], ["▁", "w", "a", "xx"], np.array([[0.3], [0.2], [0.2], [0.2], [0.1]]))
    scores = model.word_scores(words)
    assert np.isfinite(scores).all()
    assert np.array_equal(scores[1:], model.word_scores(words[1:]))


def test_nothing_to_learn_languages_from(write_documents, vocabulary):
    docs = write_documents([(1, "some words"), (2, "½"), (3, None)])
    model = language.fit_pieces(docs, vocabulary("piece_bpe_32k.model"))
    assert {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()} == {
        1: (None, 0.0), 2: ("und", 0.0), 3: ("und", 0.0)}
    assert language.identify(docs.limit(0), language.fit_pieces(docs.limit(0), vocabulary("piece_bpe_32k.model"))).count() == 0


def left_plainly(docs, sentences, words):
    """What is left of each text, by comparing the words of all runs of all documents."""
    bounds = {i: passages.sentence_bounds(t) for i, t in docs}
    texts, first, gone = dict(docs), {}, set()
    for i in sorted(texts):
        said = [texts[i][a:b].lower().split() for a, b in bounds[i]]
        lengths = list(map(len, said))
        for start in range(len(said)):
            for end in range(start, len(said)):
                long = end - start + 1 >= sentences and sum(lengths[start:end + 1]) >= words
                if long and first.setdefault(tuple(w for s in said[start:end + 1] for w in s), (i, start)) != (i, start):
                    gone |= {(i, k) for k in range(start, end + 1)}
    return {i: "".join(texts[i][a:b] for k, (a, b) in enumerate(bounds[i]) if (i, k) not in gone)
            for i in texts if any(g[0] == i for g in gone)}


@pytest.mark.parametrize("sentences, words", [(1, 12), (3, 10)])
def test_repeats_equal_a_comparison_of_all_runs(write_documents, prose, sentences, words):
    shared = [prose(i, 1, 2 + i % 6) for i in range(70, 90)]
    rows = []
    for i in range(60):
        start = i * 7 % 16
        rows.append((i, " ".join([prose(200 + i, 1 + i % 3, 5), *shared[start:start + i % 6], prose(300 + i, 2, 4)])))
    found = passages.remove_repeats(write_documents(rows), sentences=sentences, words=words).collect()
    expected = left_plainly(rows, sentences, words)
    assert {r.doc_id: r.text for r in found} == expected and len(expected) > 15


def test_later_occurrences_of_a_passage_go(write_documents, prose):
    passage, texts = prose(1, sentences=6), [prose(i) for i in range(10, 14)]
    rows = [(1, texts[0] + "\n" + passage), (2, passage + "\n" + texts[1]), (3, f"{texts[2]} {passage} {texts[3]}"),
            (4, prose(20)), (5, None), (6, ""), (7, "Yes. No. Yes. No. Yes. No."), (8, prose(21)), (8, prose(21)), (None, None)]
    found = {r.doc_id: r for r in passages.remove_repeats(write_documents(rows)).collect()}
    assert found.keys() == {2, 3}
    assert found[2].text == texts[1] and found[2].sources == [1]
    assert found[3].text == f"{texts[2]} {texts[3]}"
    assert "".join(found[3].removed).strip() == passage


@pytest.mark.parametrize("sentences, words", [(1, 30), (2, 26)])
def test_a_passage_may_be_one_or_two_long_sentences(write_documents, prose, sentences, words):
    passage, texts = prose(2, sentences, words), [prose(i) for i in range(30, 34)]
    docs = write_documents([(1, f"{texts[0]} {passage} {texts[1]}"), (2, f"{texts[2]} {passage} {texts[3]}")])
    found = passages.remove_repeats(docs).collect()
    assert [(r.doc_id, r.text, r.sources) for r in found] == [(2, f"{texts[2]} {texts[3]}", [1])]


def test_sentence_runs_against_every_run(prose):
    text = "Short one. " + prose(3, sentences=9, words=4) + "\n\nTail without an end"
    bounds = passages.sentence_bounds(text)
    assert "".join(text[a:b] for a, b in bounds) == text
    lengths = [len(text[a:b].split()) for a, b in bounds]
    runs = [(s, next((e for e in range(s + 2, len(bounds)) if sum(lengths[s:e + 1]) >= 12), None)) for s in range(len(bounds))]
    assert [(s, e) for s, e, _ in passages.sentence_runs(text, 3, 12)] == [r for r in runs if r[1] is not None]


def test_a_passage_goes_up_to_its_last_sentence(write_documents, prose):
    passage = " ".join(prose(40 + i, 1, n) for i, n in enumerate((30, 2, 2, 17)))
    texts = [prose(i) for i in range(50, 54)]
    docs = write_documents([(1, f"{texts[0]} {passage} {texts[1]}"), (2, f"{texts[2]} {passage} {texts[3]}")])
    for sentences in (1, 3):
        found = passages.remove_repeats(docs, sentences=sentences).collect()
        assert [(r.doc_id, r.text) for r in found] == [(2, f"{texts[2]} {texts[3]}")]


def test_runs_cover_every_passage(prose):
    text = " ".join(prose(60 + i, 1, n) for i, n in enumerate((9, 1, 14, 3, 3, 20, 2, 7, 7, 1, 1, 12)))
    lengths = [len(text[a:b].split()) for a, b in passages.sentence_bounds(text)]
    runs = [(s, e) for s, e, _ in passages.covering_runs(text, 2, 12)]
    assert len(runs) == len(set(runs))
    for start in range(len(lengths)):
        for end in range(start + 1, len(lengths)):
            if sum(lengths[start:end + 1]) >= 12:
                covered = {i for s, e in runs if start <= s and e <= end for i in range(s, e + 1)}
                assert covered == set(range(start, end + 1))


def test_no_documents(write_documents, vocabulary):
    docs = write_documents([])
    assert passages.remove_repeats(docs).count() == 0
    assert pieces.encode_documents(docs, vocabulary("piece_bpe_32k.model")).count() == 0
    assert token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
