"""Text operators against brute-force versions, round trips and held-out accuracy, on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.llm import class_ngrams, containment, minmax_dedup, retrieval_packing, severity, token_counts, web_archive
from matchlab.session import scratch_path

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ta", "re") for b in ("n", "s", "do", "fi", "ga", "lu", "")]
ODD = [None, "", " \n\t ", "one", "two words", "Ünï çödé 😀 words here", "a  b   c ", "x" * 5000]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [prose(rng, 120) for _ in range(12)]
    texts = [*ODD, *ODD]
    for text in base:
        for _ in range(8):
            words = text.split()
            for _ in range(rng.randrange(8)):
                words[rng.randrange(len(words))] = "edit" + str(rng.randrange(10 ** 6))
            texts.append(" ".join(words))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in minmax_dedup.near_duplicates(frame(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_long_chain_of_links_is_one_component(spark):
    nodes = [i.to_bytes(2, "big") for i in random.Random(5).sample(range(5000), 60)]
    found = minmax_dedup.components(spark.createDataFrame([(min(a, b), max(a, b)) for a, b in zip(nodes, nodes[1:])], "a binary, b binary")).collect()
    assert {bytes(r.root) for r in found} == {min(nodes)} and len(found) == len(nodes) - 1


def test_contained_items_match_shingle_sets(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (5, 12, 40, 300)] + ["too short", None, "", "Two words!"]
    texts = [*ODD, *[prose(rng, 2000) + " " + item.upper() + ", " + prose(rng, 50) for item in items[:4]], prose(rng, 100) + " " + items[2][:len(items[2]) // 2], items[1], items[1]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in containment.contained_items(frame(spark, texts), benchmark).collect()}
    assert got == {(8, 0), (9, 1), (10, 2), (11, 3), (13, 1), (14, 1), (4, 7)}  # "two words" is in no longer text
    kept = containment.without_items(frame(spark, texts).withColumn("item_id", F.lit("clash")), benchmark)
    assert {r.doc_id for r in kept.collect()} == {*range(8), 12} - {4} and kept.columns == ["doc_id", "text", "item_id"]


def test_severity_on_held_out_texts(spark):
    rng = random.Random(6)
    insults = ["grumblefoot", "grumblehead", "snorkface", "snorknose"]  # invented words
    texts, labels = [], []
    for i in range(600):
        words, toxic = prose(rng, 40).split(), i % 4 == 0
        for _ in range(rng.randrange(1, 8) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    docs = frame(spark, texts)
    rows = spark.createDataFrame([(i, t, y if i < 400 else None) for i, (t, y) in enumerate(zip(texts, labels))], "doc_id long, text string, toxic int")
    model = severity.fit_severity(rows)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = severity.with_severity(docs, model).where("doc_id >= 400").collect()
    assert sum(r.toxic == bool(labels[r.doc_id]) for r in got) >= 0.97 * len(got)
    assert severity.with_severity(frame(spark, ODD), model).where("toxic").count() == 0
    untrained = severity.fit_severity(rows.where("toxic = 0"))
    assert severity.without_toxic(docs, untrained).count() == len(texts)


@pytest.mark.parametrize("chunk", [token_counts.CHUNK, 7])
def test_token_counts_match_the_library(spark, monkeypatch, chunk):
    from sentencepiece import SentencePieceProcessor

    path, rng = tokenizer("piece_bpe_32k.model"), random.Random(7)
    texts = [*ODD, *["".join(rng.choice("aabeinst  \n,.'1é▁日😀ABT") for _ in range(rng.randrange(60))) for _ in range(800)], "the thing " * 20000, "the thing " * 20000]
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    library = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.with_token_counts(frame(spark, texts), path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}


def test_chunks_of_a_text_compose(monkeypatch):
    counter = token_counts.TokenTransducer(tokenizer("piece_bpe_32k.model"))
    text = "a walk  in the   park,\nthen home again "
    whole = counter.count(text)
    for size in range(1, 12):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        assert counter.count(text) == whole


def test_units_of_a_text_give_the_tokenizer_ids():
    words = retrieval_packing.WordTokens(tokenizer("word_bpe_49k.json"))
    texts = ["J\u030c H'S don't!'s !'LL it's5a 12 a\tb\u00e9 \x1c x\x1fy \x85z", "a<|endoftext|>b C", "I\u0130! \u017f 's\u017f \u212aK e\u0301'\u017fx",
             "a\r\nb\x0bc", "I'M'D'VE rock'n'roll_1e5 \u00d7\u00f7 caf\u00e9's", *[t or "" for t in ODD]]
    for text in texts:
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.ids(text).tolist() == [*expected, retrieval_packing.DOCUMENT_END]


def test_words_in_use_outlast_the_limit_of_kept_words(monkeypatch):
    words = retrieval_packing.WordTokens(tokenizer("word_bpe_49k.json"))
    letters = "\u023a\u0181 \u0130"  # their lower-case forms lie outside the letters' own range or need two characters
    expected = words.tokenizer.encode(letters, add_special_tokens=False).ids
    assert words.ids(letters).tolist() == [*expected, retrieval_packing.DOCUMENT_END]
    monkeypatch.setattr(retrieval_packing, "KEPT_WORDS", 2)
    first = words.ids("one, two three").tolist()
    words.ids("two")
    words.tokenizer = None  # only what was kept can be used now
    assert words.ids("one, two three").tolist() == first


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path, rng = tokenizer("word_bpe_49k.json"), random.Random(8)
    texts = [*ODD, *[prose(rng, rng.choice([3, 50, 400, 3000])) for _ in range(60)]]
    pieces = retrieval_packing.pack(frame(spark, texts), path).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids[p.start:at]))
        assert at == len(ids)
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert windows.get(p.sequence_id, 0) == p.offset
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 4096 and sum(w < 4096 for w in windows.values()) <= 8


def test_packing_scores_every_token_of_the_seed():
    rng = np.random.default_rng(10)
    texts = [rng.integers(0, 200, n).astype("<u4") for n in rng.integers(50, 400, 30)]
    shard = [retrieval_packing.Remainder(i, 0, ids, len(ids)) for i, ids in enumerate(texts)]
    mean = sum(map(len, texts)) / len(texts)
    expected = np.zeros(len(texts))
    for token in set(texts[0].tolist()):
        holders = sum(token in ids for ids in texts)
        for i, ids in enumerate(texts):
            times = int((ids == token).sum())
            expected[i] += np.log(1 + (len(texts) - holders + 0.5) / (holders + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(ids) / mean))
    assert np.allclose(retrieval_packing.ShardIndex(shard).scores(shard[0]), expected)


def test_class_model_beats_single_words_on_held_out_texts(spark):
    rng = random.Random(9)
    kinds = [[w + s for w in WORDS] for s in ("x", "y", "z")]  # an "x" word is always followed by a "y" word, and so on
    texts = [" ".join(rng.choice(kinds[j % 3]) for j in range(60)) for _ in range(150)]
    train, held_out = frame(spark, texts[:120]), frame(spark, [*texts[120:], *ODD])
    counts = class_ngrams.word_counts(train)
    model = class_ngrams.fit_class_model(train, counts)
    got = {r.doc_id: r for r in class_ngrams.scored(held_out, counts, model).collect()}
    gains = [got[i].score - got[i].base_score for i in range(30)]
    assert min(gains) > 0 and sum(gains) / 30 > 10, gains
    assert [got[30 + i].n_tokens for i in range(4)] == [1, 1, 1, 2]


def test_rare_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "ITEM_WORDS", 20)
    monkeypatch.setattr(class_ngrams, "LOCAL_WORDS", 50)
    rng = random.Random(12)
    kinds = [[f"{rng.randrange(10 ** 6)}end" for _ in range(300)] for _ in range(2)]  # equal endings; one kind follows "a", the other "b"
    common = [["sun", "sky", "sea"], ["run", "row", "ride"]]
    texts = [" ".join(f"{'ab'[k]} {rng.choice(kinds[k] if rng.random() < 0.5 else common[k])}" for k in (rng.randrange(2) for _ in range(60))) for _ in range(200)]
    train = frame(spark, texts)
    counts = class_ngrams.word_counts(train)
    model = class_ngrams.fit_class_model(train, counts)
    classes = {bytes(r.word).decode(): r["class"] for r in model.word_classes.collect()}
    assert len(classes) == counts.count()
    assert not {classes[w] for w in kinds[0] if w in classes} & {classes[w] for w in kinds[1] if w in classes}
    right, wrong = (frame(spark, [f"a {kinds[k][i]}" for i in range(20)]) for k in (0, 1))
    scores = [class_ngrams.scored(d, counts, model).agg(F.sum(F.col("score") - F.col("base_score"))).first()[0] for d in (right, wrong)]
    assert scores[0] > scores[1] + 20, scores


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (5, None, "same"), (3, "http://b/\r\nX: y", "same"), (4, "", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\né"), (7, "u", "WARC/1.1\r\n\r\né")]
    folder = scratch_path(spark, "archives")
    assert web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder) == len(pages)
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archive.read_archives(spark, folder).collect())
    first = {"same": 5, "": 6}
    assert got == sorted((i, len((h or "").encode()), web_archive.digest_of((h or "").encode()), "revisit" if first.get(h or "", i) != i else "response",
                          first[h or ""] if first.get(h or "", i) != i else None) for i, _, h in pages)


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_skips_only_damaged_records(packed):
    records = [web_archive.record_bytes(i, "u", b"payload %d " % i * 50, None, "2024-01-01T00:00:00Z") for i in range(6)]
    parts = [zlib.compress(r, 1, 31) if packed else r for r in records]
    damaged = parts[2][:len(parts[2]) // 2] + b"\0\0\0\0" + parts[2][len(parts[2]) // 2 + 4:]  # deliberately corrupted
    data = b"".join([b"junk", parts[0], parts[1], damaged, parts[3], parts[4], parts[5][:-9]])
    found = list(web_archive.salvage(data))
    assert [f.headers["warc-record-id"][-2] for f in found if f.headers] == ["0", "1", "3", "4"]
    assert found[0].start == 0 and found[-1].end == len(data) and all(a.end == b.start for a, b in zip(found, found[1:]))
    assert sum(f.problem is not None for f in found) == 3


def test_salvage_keeps_the_valid_records_of_a_shared_member():
    rng = random.Random(11)
    records = [web_archive.record_bytes(i, "u", rng.randbytes(3000), None, "2024-01-01T00:00:00Z") for i in range(6)]
    damaged = records[2][:-100] + b"\0" * 50 + records[2][-50:]  # deliberately corrupted
    member = zlib.compress(b"".join([*records[:2], damaged, *records[3:]]), 1, 31)
    last = zlib.compress(web_archive.record_bytes(6, "u", b"last", None, "2024-01-01T00:00:00Z"), 1, 31)
    broken = member[:-2000] + rng.randbytes(1000) + member[-1000:]  # deliberately corrupted

    def salvaged(data):
        found = list(web_archive.salvage(data))
        return [f.headers["warc-record-id"][-2] if f.headers else "gap" for f in found]

    assert salvaged(member + last) == ["0", "1", "gap", "3", "4", "5", "6"]
    assert salvaged(member[:-2000]) == ["0", "1", "gap", "3", "4", "gap"]
    assert salvaged(broken + last) == ["0", "1", "gap", "3", "4", "gap", "6"]


def test_groups_just_around_the_limit_lose_no_link(spark):
    """Copies of one text with a few words changed, dropped or added, so that many pairs lie close to the similarity limit."""
    random = np.random.default_rng(11)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base)]
    for i in range(150):
        words = list(base)
        for at in sorted(random.choice(60, random.integers(1, 5), replace=False), reverse=True):
            words[at:at + 1] = [[f"n{i}x{at}"], [], [words[at], f"n{at % 7}"]][random.integers(3)]
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    found = minmax_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: find(i) for i in range(len(texts))}
    assert len({find(i) for i in range(len(texts))}) > 5


def test_archives_are_read_where_they_are_written(spark, tmp_path):
    """A folder may be named with Spark's short form of a local address or as a plain path."""
    pages = spark.createDataFrame([(1, "u", "<p>"), (2, "v", None)], "page_id long, url string, html string")
    for folder in (f"file:{tmp_path}/short form", f"file://{tmp_path}/long", f"{tmp_path}/plain"):
        assert web_archive.write_archives(pages, folder) == 2
        assert sorted(r.page_id for r in web_archive.read_archives(spark, folder).collect()) == [1, 2]
