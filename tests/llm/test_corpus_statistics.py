"""Token alignment, quality rules and collocations against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from salesstar.llm import alignment, collocations, quality_rules

COLUMNS = "doc_id long, text string, lang string, n_words string, score int"
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, repeated passages and lines, nulls, odd white space and characters, and a very long text."""
    chance = random.Random(11)
    words = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 5))) for _ in range(60)]
    text = lambda n: " ".join(chance.choice(words) + chance.choice(["", "", "", ",", ".", ":\n"]) for _ in range(n))
    line = text(12).replace("\n", " ")
    texts = [text(200), text(80), "\n".join([line, text(60), line, line, " ", ""]), "Ab ab AB\tab, ab ab\n" * 40, text(90_000),
             None, "", "  \n ", "one", "a b  c \n\n d\t", " <|endoftext|> <s> <0x41> ﬁ ½ 漢字 \U0001f600", "a ▁ b", "x" * 3000, "#1 $2 *** |"]
    out = [(i, t, ["en", "de", None, "und"][i % 4], "clash", i) for i, t in enumerate(texts)]
    return [*out, out[0], out[0], (None, texts[1], "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def test_tokens_are_aligned_and_their_pairs_counted(docs, rows):
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    tokenizer, model = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    tokenizer.encode_special_tokens = True
    letters = alignment.byte_level_alphabet()

    def spans(pieces):
        end, out = 0, []
        for i, piece in pieces:
            out.append((i, end, end + len(piece)))
            end += len(piece)
        return out, b"".join(p for _, p in pieces)

    links, expected = Counter(), []
    for doc_id, text, *_ in rows:
        encoded = tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        a, a_bytes = spans([(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)])
        b, b_bytes = spans([(i, bytes([i - 3]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text or "")])
        if not text or a_bytes != (" " + text).encode() or b_bytes != a_bytes:
            expected.append((doc_id, None, []))
            continue
        own, j = [], 0
        for i, start, end in a:
            while b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                own.append((i, b[k][0]))
                k += 1
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        sides = []
        for side in (a, b):
            parts, at = [[] for _ in common], 0
            for i, _, end in side:
                parts[at].append(str(i))
                at += end == common[at]
            sides.append(parts)
        expected.append((doc_id, ";".join(",".join(x) + "|" + ",".join(y) for x, y in zip(*sides)), own))
        links.update(own)
    top = defaultdict(int)
    for (_, second), n in links.items():
        top[second] = max(top[second], n)
    want = [(doc_id, groups or "", len(own), sum(links[p] == top[p[1]] for p in own), sum(links[p] for p in own)) for doc_id, groups, own in expected]
    got = [(r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in alignment.align_documents(docs, a_path, b_path).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(bool(g) for _, g, *_ in want) >= 8 and alignment.align_documents(docs.limit(0), a_path, b_path).count() == 0


def test_pair_counts_add_up_over_blocks(docs):
    a_path, b_path = alignment.default_tokenizers()
    whole = alignment.aligned_tokens(docs, a_path, b_path).where("pair IS NOT NULL")
    split = alignment.aligned_tokens(docs.repartition(7), a_path, b_path).where("pair IS NOT NULL")
    counts = [sorted(map(tuple, alignment.pair_counts(x).collect())) for x in (whole, split)]
    assert counts[0] == counts[1] and all(links >= documents > 0 for _, documents, links in counts[0])


def test_counts_of_quality_rules(docs, rows):
    got = quality_rules.judge_texts(docs).collect()
    assert len(got) == len(rows)
    want = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted([tuple(r[c] for c in columns) for r in got], key=repr) == sorted(want, key=repr)
    assert not any(r.kept and r.base_failed for r in got) and {r.text for r in got} == {r[1] for r in rows}
    assert quality_rules.judge_texts(docs.limit(0)).count() == 0


def test_compression_bands_reject_repetition_and_noise(spark):
    """Noise and repetition of more than three words, which the other rules pass, also within a longer text."""
    chance = random.Random(2)
    common = ["".join(chance.choices("etaoinshrdlu", k=chance.randint(2, 8))) for _ in range(900)]
    text = lambda n: " ".join(chance.choice(common) for _ in range(n))
    noise = lambda n: " ".join("".join(chance.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=8)) for _ in range(n))
    doubled = lambda n: " ".join(" ".join([w, w]) for w in text(n).split())
    good = [text(chance.randint(300, 360)) for _ in range(300)]
    long = [text(3000) for _ in range(40)]
    bad = [noise(250), doubled(160), text(1500) + " " + noise(1800)]
    table = [(i, t) for i, t in enumerate([*good, *long, *[good[0]] * 400, *bad])]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_texts(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert [kept[i] for i, _ in table[-3:]] == [False] * 3
    assert sum(not kept[i] for i, _ in table[:-3]) <= 4


def test_collocations(docs, rows):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, language, *_ in rows:
        language = language or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            counts[language].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = []
    for language, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= 20}
        inside = {q[i:i + k] for q, n in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if n >= frequent[q[i:i + k]]}
        scored = []
        for phrase, n in frequent.items():
            if phrase not in inside:
                cuts = [(1000 * n * totals[language] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -n, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        want += [(language, i + 1, p.decode(), -n, left, right, totals[language], -s) for i, (s, n, p, left, right) in enumerate(sorted(scored)[:50])]
    got = [tuple(r) for r in collocations.find_collocations(docs, min_count=20, reported=50).collect()]
    assert sorted(got) == sorted(want) and len(want) > 50
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_phrases_are_counted_once_by_first_part_and_last_word(spark):
    texts = collocations.texts_by_language(spark.createDataFrame([("en", "a b c. a b d")] * 30 + [("en", "b c")] * 5, "lang string, text string"))
    vocabulary = collocations.count_words(texts)
    key = {r.word.decode(): r.key for r in vocabulary.collect()}
    relation = collocations.frequent_words(texts, collocations.bitmap(vocabulary.select("key")))
    pairs = collocations.count_phrases(relation, 2, 31).collect()
    assert {(r["head"], r["last"]): r["n"] for r in pairs} == {(key["a"], key["b"]): 60, (key["b"], key["c"]): 35}
    relation = collocations.semi_join(relation, 2, collocations.bitmap(spark.createDataFrame(pairs).select("key")))
    triples = collocations.count_phrases(relation, 3, 1).collect()
    first = {(r["head"], r["last"]): r["key"] for r in pairs}[key["a"], key["b"]]
    assert [(r["head"], r["last"], r["n"]) for r in triples] == [(first, key["c"], 30)]


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    numbers = (9_000_000_000_000, 8_999_999_999_999, 9_000_000_000_001, 3)
    row = spark.createDataFrame([numbers], "a long, n long, l long, r long")
    assert row.select(collocations.association(row.a, row.n, row.l, row.r)).first()[0] == 1000 * numbers[0] * numbers[1] // (numbers[2] * numbers[3])
