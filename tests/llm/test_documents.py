"""The operators on documents against plain versions, on small rows made up for the tests."""

import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtable.llm import (divergence_rules, line_quality, line_runs, personal_data, prefix_bpe, sequence_packing, shingle_join,
                          token_counts)
from logtable.llm.tables import tokenizer_file

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lang string, n_lines string"  # n_lines: a column whose name clashes
WORD = re.compile("[^\x20\x09-\x0D]+")


def texts():
    rng = random.Random(5)
    words = ["alpha", "Beta,", "the", "of", "naïve", "x1", "longer", "ÉTÉ", "zeta.", "and"] + [f"w{i}" for i in range(40)]
    shared = "This line of boilerplate stands in a good many documents"
    rows = [None, "", " ", "\n\n", "one", "one two three", "a  b \n c", "<|endoftext|>x <s> ▁▁ a", "é😀 日本 \x00\x85 end", "a" * 3000]
    rows += [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(25)]
    rows += [f"{rows[12 + i]}\n {shared.upper() if i % 2 else shared}\t\nshort" for i in range(8)]
    rows += [rows[15], rows[15], rows[16] + " more", rows[17].replace("the", "an", 1), " ".join(words * 60)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, text, ("en", "de", None, "xx")[i % 4], "clash") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_fill_sequences_without_gaps(documents):
    from tokenizers import Tokenizer

    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    packed = sequence_packing.pack(sequence_packing.document_pieces(documents, definition, 128), 128).collect()
    total, ends = 0, {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        ids = np.array(library.encode(texts()[r["doc_id"] // 3] or "", add_special_tokens=False).ids + [0], "<u4")
        assert zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        total += r["length"]
    assert max(ends.values()) <= 128 and len(ends) <= -(-total // 128) + 1
    assert {r["doc_id"] for r in packed} == {3 * i for i in range(len(texts()))}


@pytest.mark.parametrize("seed", range(5))
def test_fullest_combination_matches_all_sums(seed):
    rng = random.Random(seed)
    counts, room = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(6)}, rng.randint(20, 90)
    sums = {0}
    for length, n in counts.items():
        sums = {s + length * k for s in sums for k in range(n + 1)}
    chosen = sequence_packing.fullest(counts, room)
    assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
    assert all(c <= counts[n] for n, c in chosen.items())


def test_tokens_equal_the_libraries(spark, documents):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    definition, model = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    library, pieces = Tokenizer.from_str(definition.decode()), SentencePieceProcessor(model_proto=model)
    encoded, counted = by_id(prefix_bpe.round_trip(documents, definition)), by_id(token_counts.count_tokens(documents, model, 100))
    for i, text in enumerate(t or "" for t in texts()):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoded[3 * i]["ids"] == np.array(ids, "<u4").tobytes()
        assert encoded[3 * i]["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert counted[3 * i]["n_tokens"] == len(pieces.encode(text))
        assert counted[3 * i]["over_limit"] == (len(pieces.encode(text)) > 100)


def test_groups_equal_those_of_all_pairs(documents):
    sets = []
    for text in texts():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(shingle_join.similar_documents(documents))
    assert [found[3 * i]["component_id"] for i in range(len(sets))] == [3 * g for g in group]
    assert [found[3 * i]["n_shingles"] for i in range(len(sets))] == list(map(len, sets))


def test_copies_alike_only_to_their_original_are_one_group(spark):
    rng = random.Random(8)
    original = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for i in range(1, 40):
        copy = list(original)
        for at in rng.sample(range(10, 190), 5):
            copy[at] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    sets = [set(zip(*(text.split()[k:] for k in range(5)))) for _, text in rows]
    alike = lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    assert all(alike(sets[0], s) for s in sets) and not any(alike(a, b) for a in sets[1:20] for b in sets[20:])
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_tree_finds_every_similar_set():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 10 ** 9, 60)
    sets = [np.unique(np.r_[base[:rng.integers(30, 60)], rng.integers(0, 10 ** 9, rng.integers(0, 20))]) for _ in range(120)]
    sets += [np.arange(i, 300_000 + i) for i in (0, 10_000)]  # more than a byte holds in each group
    tree = shingle_join.CountTree(shingle_join.points_of([shingle_join.group_counts(s, 256) for s in sets], 256), np.array(list(map(len, sets))))
    for i, s in enumerate(sets):
        near = set(tree.near(i, len(s))[0].tolist())
        assert {i for i, other in enumerate(sets) if shingle_join.similar(s, other)} <= near


def test_shared_lines_stay_only_in_the_last_document(documents):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    holders = {}
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    last = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert last
    found = by_id(line_runs.drop_shared_lines(documents, batches=5))
    for i, text in enumerate(t or "" for t in texts()):
        kept = [line for line in text.split("\n") if last.get(key(line), i) == i]
        r = found[3 * i]
        assert (r["n_lines"], r["n_dropped"], r["text"] or "") == (text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept))


def test_rules_count_as_plain_code_does(documents):
    found = by_id(divergence_rules.judge(documents))
    for i, text in enumerate(t or "" for t in texts()):
        words, places = WORD.findall(text), {}
        for j in range(len(words) - 7):
            places.setdefault(tuple(words[j:j + 8]), []).append(j)
        again = {k for at in places.values() if len(at) > 1 for j in at for k in range(j, j + 8)}
        lines, r = [x for x in text.split("\n") if WORD.search(x)], found[3 * i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r["base_failed"] and r["kept"])


def test_texts_in_another_language_or_without_common_words_are_rejected(spark):
    rng, rows = random.Random(4), []
    for lang, common in divergence_rules.COMMON_WORDS.items():
        others = [x for x in divergence_rules.COMMON_WORDS if x != lang]
        for i in range(60):
            text = " ".join(rng.choice(common) if rng.random() < 0.2 else f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(200))
            rows.append((len(rows), text, lang, "clean"))
            if i < 3:
                rows.append((len(rows), text, others[i], "other"))
                rows.append((len(rows), " ".join(w for w in text.split() if w not in common), lang, "none"))
    found = by_id(divergence_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, kind string")))
    assert [i for i, *_, kind in rows if found[i]["kept"] != (kind == "clean")] == []


def test_fixed_formats_equal_the_plain_patterns(spark):
    # Addresses and numbers made up for the test.
    rows = [None, "", "a@b.c_d@e.f x@y._z@q.r.", "1.2.3.4.5.6.7.8 1.2.3.400 01.002.0003.4", "é😀 a.b@c.de",
            "4111 1111 1111 1111 4111-1111-1111-1111 4111111111111112 4111  1111", "+1 (234) 567-8900)) +12 3", "9" * 9000, "a" * 9000 + "@"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(personal_data.find(documents))
    for i, text in enumerate(rows[:-1]):
        assert [tuple(x) for x in found[i]["base"]] == sorted(
            (m.start(), n, m.end(), k) for n, (k, p) in enumerate(plain.items()) for m in re.finditer(p, text or "") if valid(k, m[0]))
        assert {tuple(x) for x in found[i]["base"]} <= {tuple(x) for x in found[i]["spans"]}
    assert by_id(personal_data.redact(documents))[4]["text"] == "é😀 [EMAIL]"


def test_personal_data_beside_other_is_redacted_whole(spark):
    # Addresses and numbers made up for the test.
    rows = ["+1 212 555 0199 192.168.1.10", "+49 30 1234567 3dprint@example.com", "on 2024-01-05 192.168.1.10 answered"]
    found = by_id(personal_data.redact(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(3)] == ["[NUMBER] [IP]", "[PHONE]", "on 2024-01-05 [IP] answered"]


def test_numbers_that_fixed_formats_miss_are_found_however_many(spark):
    # Numbers made up for the test; the last kind has no valid check digit.
    rows = [(i, (f"reach us at (212) 555-{i:04} today", f"tel. 030 1234 {i:04} now", f"mail a{i}@example.com", f"part 98079157627{i:04}1 "
             f"or {'' if i % 8 == 3 else '98079157627'}")[i % 4]) for i in range(400)]
    found = by_id(personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(len(found[i]["spans"]) == 1 for i in range(400) if i % 4 < 3)
    unsure = [i for i, text in rows if i % 4 == 3 and sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(text.split()[1]))) % 10]
    assert unsure and not any(x["start"] == 5 for i in unsure for x in found[i]["spans"])


def test_cuts_of_many_spans_equal_those_joined_one_by_one(spark):
    rng = random.Random(4)
    rows = []
    for n in (1, 2, 5, 40, 300):
        starts = sorted(rng.randint(0, 12 * n) for _ in range(n))
        rows.append((n, [(start, start + rng.randint(1, 15), f"k{i}") for i, start in enumerate(starts)]))
    df = spark.createDataFrame(rows, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")
    found = by_id(df.select("doc_id", personal_data.merged(F.col("spans")).alias("cuts")))
    for n, spans in rows:
        cuts = []
        for start, end, kind in spans:
            if cuts and cuts[-1][1] > start:
                cuts[-1][1] = max(cuts[-1][1], end)
            else:
                cuts.append([start, end, kind])
        assert [list(x) for x in found[n]["cuts"]] == cuts


def test_classifier_separates_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    field = line_quality.learn(documents, labels.filter(~line_quality.held_out()))
    scores = line_quality.score(documents, field).join(labels.filter(line_quality.held_out()), "doc_id")
    right = scores.select(F.avg(((F.col("score") >= line_quality.CUT).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95


@pytest.mark.parametrize("padded", [line_quality.PADDED, 6])
def test_chances_of_lines_equal_those_over_all_labellings(monkeypatch, padded):
    monkeypatch.setattr(line_quality, "PADDED", padded)
    rng = np.random.default_rng(1)
    field = line_quality.LineField(np.zeros(1), rng.normal(size=(2, 2)))
    emissions = [rng.normal(size=n) for n in (3, 1, 6, 2, 6)]
    chances, pairs = field.marginals(emissions)
    expected = np.zeros((2, 2))
    for e, found in zip(emissions, chances):
        labellings = list(itertools.product((0, 1), repeat=len(e)))
        weights = np.array([np.exp(e @ y + sum(field.pairs[a, b] for a, b in zip(y, y[1:]))) for y in labellings])
        weights /= weights.sum()
        assert np.allclose(found, weights @ np.array(labellings))
        for y, weight in zip(labellings, weights):
            for a, b in zip(y, y[1:]):
                expected[a, b] += weight
    assert np.allclose(pairs, expected)


def test_one_text_of_many_lines_needs_little_memory():
    field = line_quality.LineField(np.zeros(1), np.zeros((2, 2)))
    tracemalloc.start()
    chances, _ = field.marginals([np.zeros(30_000)] + [np.zeros(3)] * 199)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(chances[0]) == 30_000 and len(chances[1]) == 3 and peak < 120e6


def test_encoder_forgets_words_of_indented_texts(monkeypatch):
    monkeypatch.setattr(prefix_bpe, "CACHED_WORDS", 100)
    monkeypatch.setattr(prefix_bpe, "CACHED_PAIRS", 100)
    encoder = prefix_bpe.PrefixEncoder(tokenizer_file("byte_bpe_50k.json"))
    for i in range(300):
        text = f"if x{i}:\n    return word{i}"
        assert encoder.decode(encoder.encode(text)) == text
    assert len(encoder.words) < 120 and len(encoder.rules.fits) < 300


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert line_quality.score(none, line_quality.LineField(np.zeros(27), np.zeros((2, 2)))).count() == 0
    assert prefix_bpe.round_trip(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model"), 100).count() == 0
    assert sequence_packing.pack(sequence_packing.document_pieces(none, tokenizer_file("word_bpe_49k.json"), 128), 128).count() == 0
    for run in (shingle_join.similar_documents, line_runs.drop_shared_lines, divergence_rules.judge, personal_data.find, personal_data.redact):
        assert run(none).count() == 0
