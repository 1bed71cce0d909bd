"""The corpus operators against plain Python statements of what they return."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import (
    curriculum,
    host_rules,
    licenses,
    partial_matching,
    repeated_passages,
    sentencepiece_codec,
    shingle_join,
    token_records,
    warc_archive,
    winnowing,
)
from eventide.llm.common import BATCH_BYTES, staged

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, size long, keys string"


def made_up_texts() -> list[str | None]:
    """Invented word lists: copies, near copies, shared passages, repeats, odd characters."""
    rng = np.random.default_rng(3)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né") for b in ("ra", "tu", "si,", "vo.", "日")]
    texts: list[str | None] = [" ".join(rng.choice(vocabulary, n)) for n in (1, 2, 3, 19, 60, 80, 150, 400, 90, 120)]
    passage, base = " ".join(rng.choice(vocabulary, 55)), texts[7].split(" ")
    texts += [texts[6], texts[6], " ".join([*base[:200], "new", *base[201:]]), " ".join([*base[:90], "odd", *base[91:]])]
    texts += [f"{texts[8]} {passage} {texts[4]}", f"{texts[3]}\n{passage}\n\nend", f"{passage}\t {texts[9]}"]
    texts += [None, "", " \n\t ", "a\0b  c\x1f d", "one two\none two\n# | & one two\none two", "again and " * 40, "so again and " + "again and " * 60, "x" * 3000]
    return texts


def made_up_rows() -> list[tuple]:
    texts = made_up_texts()
    rows = [(i, t, ("aa", "bb", None)[i % 3], ("s1", "s2", "s3", None)[i % 4], len(WORD.findall(t or "")), "x") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[7], (None, texts[6], "aa", "s1", len(WORD.findall(texts[6])), "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(rows, expected) -> None:
    assert sorted(map(str, (tuple(r) for r in rows))) == sorted(map(str, expected))


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 50, "same", None, "", "same", "other\r\n\r\n", "same"]
    rows = [(i, "http://a/é b\r\nX: y" if i else None, h) for i, h in enumerate(html)] + [(-5, "u", "same"), (None, "u", "lone")]
    largest = {}
    for page, _, h in rows:
        if page is not None:
            largest[h or ""] = max(page, largest.get(h or "", page))
    expected = []
    for page, _, h in rows:
        data, target = (h or "").encode(), largest.get(h or "")
        revisit = target is not None and target != page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, len(data), digest, "revisit" if revisit else "response", target if revisit else None, None if revisit else data))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc_archive.write_archives(pages)
    read = warc_archive.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    same([(*r[:5], None if r[5] is None else bytes(r[5])) for r in read.collect()], expected)
    assert all(r.record_type == "response" for r in warc_archive.read_archives(warc_archive.write_archives(pages, 100)).collect())
    assert warc_archive.read_archives(warc_archive.write_archives(pages.limit(0))).count() == 0


def test_archive_dictionary_leads_the_file(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<html><body class=main>" * 9), F.sha2(F.col("id").cast("string"), 256)).alias("html"))
    path = warc_archive.write_archives(pages).first()["path"].removeprefix("file:")
    with open("/" + path.lstrip("/"), "rb") as f:
        assert int.from_bytes(f.read(4), "little") == warc_archive.DICTIONARY_FRAME


def test_winnowing_guarantee_and_ties():
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("abc"), 400))
    hashes = winnowing.gram_hashes(text, 8)
    expected = {}
    for i in range(len(hashes) - 15):
        window = hashes[i : i + 16].tolist()
        expected[i + max(j for j, h in enumerate(window) if h == min(window))] = min(window)
    found, positions = winnowing.winnow(text, 8, 16)
    assert dict(zip(positions.tolist(), found.tolist(), strict=True)) == expected
    other = "zz" + text[100:123] + "yy"
    assert set(found) & set(winnowing.winnow(other, 8, 16)[0])


def test_edit_sensitivity(docs, empty):
    rows = sorted(made_up_rows(), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = []
    for i, row in enumerate(rows):
        text, after = row[1] or "", rows[(i + 1) % len(rows)][1] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        near = winnowing.likeness(winnowing.winnow(text, 8, 16)[0], winnowing.winnow(edited, 8, 16)[0])
        expected.append((row[0], len(text), hashlib.sha256(edited.encode()).hexdigest(), near))
    same(winnowing.edit_sensitivity(docs).select("doc_id", "n_chars", "edited_sha256", "near_edited").collect(), expected)
    assert winnowing.edit_sensitivity(empty).count() == 0
    assert winnowing.fingerprints(docs, 8, 16).where("text is null and size(hashes) = 0").count() == 1


def rules(text: str) -> tuple:
    found, runs, covered, seen, repeats = WORD.findall(text), defaultdict(list), set(), set(), 0
    for i in range(len(found) - 7):
        runs[tuple(found[i : i + 8])].append(i)
    for places in runs.values():
        if len(places) > 1:
            covered |= {i + j for i in places for j in range(8)}
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered), failed


def test_rules_and_hosts(spark, docs, empty):
    measured = host_rules.with_rules(docs)
    same(measured.select("doc_id", *host_rules.RULE_COLUMNS, "base_failed").collect(), [(r[0], *rules(r[1] or "")) for r in made_up_rows()])
    assert host_rules.judge(host_rules.with_rules(empty), "source").count() == 0
    # A host that always fails is rejected as a whole; one failure on a small host is not enough.
    rows = [("bad", i > 2) for i in range(100)] + [("good", False)] * 300 + [("small", i == 0) for i in range(2)]
    judged = host_rules.judge(spark.createDataFrame(rows, "host string, base_failed boolean"), "host")
    kept = {(r.host, r.base_failed): r.kept for r in judged.distinct().collect()}
    assert kept == {("bad", True): False, ("bad", False): False, ("good", False): True, ("small", True): False, ("small", False): True}


@pytest.mark.parametrize("bucket_windows, single_splits", [(40_000, 256), (1, 1 << 40), (1, 2)])
def test_repeated_passages(docs, empty, monkeypatch, bucket_windows, single_splits):
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", bucket_windows)
    monkeypatch.setattr(repeated_passages, "SINGLE_SPLITS", single_splits)
    first: dict = {}
    found = [(r[0] if r[0] is not None else 1 << 62, WORD.findall(r[1] or "")) for r in made_up_rows()]
    for order, w in found:
        for i in range(len(w) - 49):
            first[tuple(w[i : i + 50])] = min(order, first.get(tuple(w[i : i + 50]), order))
    expected = []
    for row, (order, w) in zip(made_up_rows(), found, strict=True):
        gone = {i + j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < order for j in range(50)}
        expected.append((row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert any(0 < e[2] < e[1] for e in expected)
    same(repeated_passages.with_removals(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect(), expected)
    assert repeated_passages.with_removals(empty).count() == 0


def test_token_records(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected, start = [], 0
    for row in sorted(made_up_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*library.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        expected.append((row[0], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    files = token_records.write_records(docs, path, end_id=2)
    same(token_records.read_records(files).select("doc_id", "start", "n_tokens", F.crc32("ids")).collect(), expected)
    file = files.orderBy("part").first().asDict()
    key, ids = token_records.read_at(file, 1)
    assert (key, len(ids)) == (expected[1][0], expected[1][2])
    assert token_records.read_records(token_records.write_records(empty, path, end_id=2)).count() == 0


def test_damaged_record_is_an_error():
    import io

    assert token_records.masked_crc32c(b"123456789") == (((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF)
    record = bytearray(token_records.frame(b"payload" * 400))
    assert token_records.read_frame(io.BytesIO(record)) == b"payload" * 400
    record[1500] ^= 1
    with pytest.raises(ValueError):
        token_records.read_frame(io.BytesIO(record))


def test_mix_meets_targets(spark, empty):
    rows = [(i, None, None, ("a", "b", "c", None)[(i % 10) // 3], 50 + i % 100, "x") for i in range(4000)]
    planned = curriculum.mix(spark.createDataFrame(rows, SCHEMA), [3.0, 1.0, 2.0], [-0.5, 0.5, 0.0]).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += r[4]
    weights, left, targets = dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True)), 1.5 * sum(sizes.values()), {}
    while over := [s for s in weights if s not in targets and left * weights[s] / sum(w for t, w in weights.items() if t not in targets) > 2 * sizes[s]]:
        targets |= {s: 2.0 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    rest = sum(w for s, w in weights.items() if s not in targets)
    targets |= {s: left * w / rest for s, w in weights.items() if s not in targets}
    for source, target in targets.items():
        own = [r for r in planned if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == pytest.approx(target, abs=150)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
    early = {s: np.mean([p < 0.5 for r in planned if r.source == s for p in r.positions]) for s in ("a", "b")}
    assert early["a"] > 0.55 and early["b"] < 0.45
    assert curriculum.mix(empty, [1.0], [0.0]).count() == 0


def test_shingle_join(docs, empty):
    rows = made_up_rows()
    sets = []
    for row in rows:
        w = WORD.findall((row[1] or "").translate(LOWER))
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                label = [label[i] if x == label[j] else x for x in label]
    smallest = {x: min((r[0] for r, y in zip(rows, label, strict=True) if x == y and r[0] is not None), default=None) for x in label}
    expected = [(r[0], len(s), smallest[x] if s else r[0]) for r, s, x in zip(rows, sets, label, strict=True)]
    same(shingle_join.linked_documents(docs).collect(), expected)
    assert shingle_join.linked_documents(empty).count() == 0


def test_parts_and_bitmaps_never_lose_a_link():
    rng = np.random.default_rng(5)
    limits = shingle_join.band_limits(90, 5000)
    for size in (1, 9, 10, 19, 20, 57, 400):
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        change = int(len(a) * 0.1 / 1.9)
        b = np.unique(np.concatenate((a[change:], rng.integers(0, 1 << 63, change, np.uint64))))
        assert shingle_join.links(a, b, 90)
        assert set(shingle_join.part_keys(a, 90, limits)) & set(shingle_join.part_keys(b, 90, limits))
        bits = shingle_join.signatures([a, b])
        bound = shingle_join.overlap_bound(len(a), len(b), bits[0], bits[1])
        assert bound >= len(np.intersect1d(a, b))


def test_near_duplicates_meet_in_many_tiles(spark):
    rng = np.random.default_rng(8)
    texts = []
    for size in (4, 30, 90, 200):
        base = [f"w{i}" for i in rng.integers(0, 400, size)]
        for _ in range(15):
            places = set(rng.integers(0, size, rng.integers(0, 5)).tolist())
            texts.append(" ".join(f"x{rng.integers(9)}" if i in places else w for i, w in enumerate(base)))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    for tile in (3, 1000):
        found = shingle_join.linked_documents(rows, shingle=5, percent=80, tile=tile).collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_a_tile_returns_fewer_links_than_it_has_sets():
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 63, 300, np.uint64)
    for copies in (50, 100, 200):
        sets = [np.unique(np.append(base[rng.permutation(300)[:290]], rng.integers(0, 1 << 63, 5, np.uint64))) for _ in range(copies)]
        rows = np.arange(copies)
        found = shingle_join.tile_links(sets, rows.copy(), rows, rows, 90)
        assert len(found) == copies - 1
        assert all(shingle_join.links(sets[i], sets[j], 90) for i, j in found)


def test_licenses_inherit_from_the_nearest_folder(spark):
    mit, apache = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["Apache-2.0"]
    rows = [("p/LICENSE", f"intro\n{mit}."), ("p/q/COPYING", apache), ("p/a.txt", "plain words"), ("p/q/r/b.txt", None)]
    rows += [("p/q/c.txt", f"{mit}\ncode"), ("z/d.txt", "nothing here"), (None, "x"), ("p/a.txt", "plain words")]
    found = licenses.scan(spark.createDataFrame(rows, "path string, text string")).select("path", "license", "basis", "license_folder")
    same(found.collect(), [
        ("p/LICENSE", "MIT", "header", None), ("p/q/COPYING", "Apache-2.0", "header", None), ("p/a.txt", "MIT", "folder", "p"),
        ("p/q/r/b.txt", "Apache-2.0", "folder", "p/q"), ("p/q/c.txt", "MIT", "header", None), ("z/d.txt", None, None, None),
        (None, None, None, None), ("p/a.txt", "MIT", "folder", "p"),
    ])
    assert licenses.scan(spark.createDataFrame([], "path string, text string")).count() == 0


def test_partial_matching(spark, docs, empty):
    scored = partial_matching.text_scores(docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False)))).collect()
    train, texts = Counter(), []
    for row in made_up_rows():
        w = [*(row[1] or "").encode().lower().split(), b"\n"]
        texts.append((row[0], w))
        if row[0] is None or row[0] % 3:
            train.update(w)
    total = sum(train.values())
    expected = [(d, len(w), sum(train[x] > 0 for x in w), total, round(sum(np.log10((train[x] + 1) / (total + len(train) + 1)) for x in w), 6)) for d, w in texts]
    same([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, float(round(r.base_score, 6))) for r in scored], [(*e[:4], float(e[4])) for e in expected])
    assert partial_matching.text_scores(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_partial_matching_is_a_distribution(spark):
    """All texts of one or two letters, and longer ones by their start, have probabilities that sum to at most 1."""
    train = [(i, t, "x", False) for i, t in enumerate(["ab ba", "abab b", "aab", "b a ab"] * 5)]
    tests = [(100 + i, chr(97 + i // 27) + chr(97 + i % 27) if i % 27 < 26 else chr(97 + i // 27), "x", True) for i in range(26 * 27)]
    rows = spark.createDataFrame([*train, *tests, (9999, "", "x", True)], "doc_id long, text string, lang string, held_out boolean")
    scores = {r.doc_id: r.score for r in partial_matching.text_scores(rows).collect()}
    total = sum(10 ** s for d, s in scores.items() if d >= 100)
    assert 0.02 < total < 1
    assert scores[100 + 1] > scores[100 + 25 * 27 + 25]  # "ab" against "zz"


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("made up "), 1000).alias("text"))
    found = staged(texts.mapInArrow(sizes, "n long, size long"), "sizes", texts=True).collect()
    assert sum(r.n for r in found) == 3000
    assert max(r["size"] for r in found) < 1.1 * BATCH_BYTES


def test_order_of_words_counts(spark):
    """Made-up sentences whose word endings tell how the next word begins: a held-out text beats its shuffled words."""
    rng = np.random.default_rng(4)
    follows = {"dorna": ["akelt", "amiru"], "akelt": ["torve", "tisso"], "amiru": ["ulbon"], "torve": ["egrat"], "tisso": ["ombra"], "ulbon": ["norik"], "egrat": ["tisso"], "ombra": ["akelt"], "norik": ["kundo"], "kundo": ["ombra"]}

    def sentence(length: int) -> list[str]:
        found = ["dorna"]
        while len(found) < length:
            found.append(str(rng.choice(follows[found[-1]])))
        return found

    rows = [(i, " ".join(sentence(40)), "x", False) for i in range(200)]
    for i in range(10):
        held = sentence(40)
        rows += [(1000 + i, " ".join(held), "x", True), (2000 + i, " ".join(rng.permutation(held)), "x", True)]
    found = partial_matching.text_scores(spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean"))
    scores = {r.doc_id: r for r in found.collect()}
    for i in range(10):
        assert scores[1000 + i].score > scores[2000 + i].score + 10
        assert scores[1000 + i].score > scores[1000 + i].base_score


def test_mix_keeps_columns_with_its_names(spark):
    rows = [(i, f"word {i}", "s", 999, "t", "p", 7) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target string, position string, copies int")
    ordered = curriculum.in_training_order(docs, [1.0], [0.0])
    assert sorted(ordered.columns) == sorted(docs.columns)
    found = ordered.collect()
    assert {(r.size, r.target, r.copies) for r in found} == {(999, "t", 7)}
    assert [r.position for r in found] == sorted(r.position for r in found)
    first = [r.positions[0] if r.positions else 2 for r in curriculum.by_first_position(curriculum.mix(docs, [1.0], [0.0], 0.5)).collect()]
    assert first == sorted(first) and 0 < first.count(2) < 20


def test_runs_of_other_lengths_are_refused():
    with pytest.raises(ValueError):
        winnowing.gram_hashes("some text to hash", 10)


def test_pieces_match_the_library(docs, empty):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = []
    for row in made_up_rows():
        ids = library.encode(row[1] or "", add_bos=True, add_eos=True)
        expected.append((row[0], np.array(ids, "<u4").tobytes(), len(ids), library.decode(ids)))
    same([(r[0], bytes(r[1]), *r[2:]) for r in sentencepiece_codec.encode_decode(docs, path).collect()], expected)
    assert sentencepiece_codec.encode_decode(empty, path).count() == 0
