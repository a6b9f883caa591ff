"""The document operators against brute force, round trips and held-out labels, over small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from conceptspace.llm import boosted_trees, components, digests, hilbert, mixing, packing, quality_rules, quotes, repeats, simhash, toxicity
from conceptspace.llm.common import prepare

DOCS = "doc_id long, text string, source string, kept string, ledger int"  # the last two clash with result columns


def odd_documents(seed=1, n=60):
    """Made-up texts with copies, near copies, shared passages, blanks, nulls, repeated rows and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    line = lambda k: " ".join(word() for _ in range(k))
    shared = line(30)
    texts = [line(rng.randint(1, 120)) for _ in range(n)]
    texts += [texts[0], texts[1], texts[2] + " end", "x " + texts[3], shared, line(5) + shared + line(5), shared[7:] + "\n" + line(9)]
    texts += [None, "", " \n\t", "é", line(20_000), "la " * 300, "a\x0bb\xa0c", texts[5]]
    rows = [(i * 3 % 101, t, rng.choice(["web", "web", "web", "book", None, "é"]), "x", 1) for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    return spark.createDataFrame(odd_documents(), DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages_match_brute_force(docs, empty):
    rows = odd_documents()
    first = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(doc_id, first.get(data[p:p + 50], doc_id))
    found = repeats.remove_repeats(docs).select("doc_id", "kept", "removed", "source").collect()
    assert len(found) == len(rows)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    for r in found:
        data = texts[r.doc_id]
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < r.doc_id:
                gone[p:p + 50] = True
        assert r.kept == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert sum(b - a for a, b in r.removed) == gone.sum()
    assert repeats.remove_repeats(empty).count() == 0


def test_ends_of_a_common_passage_are_spread(spark, monkeypatch):
    """Many documents hold one passage between bytes of their own; no task gets a large part of what is compared."""
    from pyspark.sql.group import GroupedData
    for name, value in {"SHARE": 4000, "COMMON": 50, "COUNTED": 1}.items():
        monkeypatch.setattr(repeats, name, value, raising=False)
    grouped, apply = {}, GroupedData.applyInArrow

    def noted(self, func, schema):
        grouped[schema if isinstance(schema, str) else ""] = self._df
        return apply(self, func, schema)
    monkeypatch.setattr(GroupedData, "applyInArrow", noted)
    rng = random.Random(8)
    some = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    passage = some(90)
    rows = [(i, some(60) + ("" if i % 4 else some(1)) + passage + some(60)) for i in range(400)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "removed").collect()
    first = {}
    for i, t in rows:
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    for r in found:
        text = rows[r.doc_id][1]
        gone = {b for p in range(len(text) - 49) if first[text[p:p + 50]] < r.doc_id for b in range(p, p + 50)}
        assert {b for low, high in r.removed for b in range(low, high)} == gone
    sizes = {}
    for r in grouped["_part int, ranges binary"].where("strings is not null").collect():
        sizes[r.bucket] = sizes.get(r.bucket, 0) + len(repeats.zstandard.decompress(r.strings))
    assert max(sizes.values()) < 0.15 * sum(sizes.values())


def test_suffix_order_is_sorted(tmp_path):
    rng = random.Random(3)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 9))).encode() for _ in range(80)]
    symbols, common = repeats.suffix_order(strings, tmp_path)
    suffixes = sorted((s[i:], i, k) for k, s in enumerate(strings) for i in range(len(s) + 1))
    assert sorted(symbols.tolist()) == sorted(strings[k][i - 1] + 1 if i else 0 for _, i, k in suffixes)
    prefix = lambda a, b: len(os.path.commonprefix([a, b]))
    assert common.tolist() == [0, *[prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]]


def test_windows_are_compared_in_small_groups(monkeypatch):
    """However many strings there are, each suffix order takes a few; every window still finds its first owner."""
    rng, match, sizes, order = random.Random(4), 50, [], repeats.suffix_order
    monkeypatch.setattr(repeats, "ORDERED", 4000, raising=False)
    monkeypatch.setattr(repeats, "suffix_order", lambda strings, folder: sizes.append(sum(map(len, strings))) or order(strings, folder))
    passages = [bytes(rng.choices(b"abcd", k=200)) for _ in range(20)]
    texts = [passages[i % 20][rng.randint(0, 60):rng.randint(120, 200)] for i in range(200)]
    which, _, at, n = repeats.stretches(texts, match)
    held = {}
    for i, a, k in zip(which.tolist(), at.tolist(), n.tolist()):
        held.setdefault(texts[i][a:a + k + match - 1], i)
    first = {}
    for s, i in held.items():
        for p in range(len(s) - match + 1):
            first[s[p:p + match]] = min(i, first.get(s[p:p + match], i))
    found = repeats.first_owners(list(held), np.array(list(held.values())), match)
    assert found.tolist() == [first[s[p:p + match]] for s in held for p in range(len(s) - match + 1)]
    assert max(sizes) < 0.5 * sum(sizes)


def test_mix_meets_targets(docs, empty):
    placed, segments = mixing.mix(docs, block=16)
    rows = mixing.words_taken(placed, segments).join(placed.select("source_no", F.col("source_no").alias("s")).distinct(), "source_no").collect()
    assert len(rows) == docs.count()
    for no in {r.source_no for r in rows}:
        own = [r for r in rows if r.source_no == no]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r["size"] for r in rows)
    assert abs(sum({r.source_no: r.target for r in rows}.values()) - sum(r["size"] for r in rows)) < 1e-6
    assert mixing.words_taken(*mixing.mix(empty)).count() == 0
    texts = mixing.mixed_texts(docs.where("doc_id < 60"), block=16)
    assert texts.columns == docs.columns and texts.where("text is null").count() == 0


def test_mix_is_written_by_shard(spark, scratch):
    """Made-up texts: shards hold the words that were drawn for them, and each has about its share of every source."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(40)), "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"block": 8, "shard_words": 1500}
    mixing.write_mix(docs, f"{scratch}/mix", **options)
    placed, segments = mixing.mix(docs, **options)
    drawn = {(r.shard, r.source_no): r.n for r in segments.groupBy("shard", "source_no").agg(F.sum("words").alias("n")).collect()}
    found = spark.read.parquet(f"{scratch}/mix").groupBy("shard", "source").agg(F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n")).collect()
    assert {(r.shard, "abc".index(r.source)): r.n for r in found} == drawn and len(drawn) == 24
    targets = {r.source_no: r.target for r in placed.select("source_no", "target").distinct().collect()}
    for (_, source), n in drawn.items():
        assert abs(n - targets[source] / 8) < 5 * 8 * (targets[source] / 8 / 8) ** 0.5
    for r in mixing.words_taken(placed, segments).collect():
        assert (r.n_shards > 0) == (r.taken > 0) and r.n_shards <= 8


def test_shuffled_index_is_a_permutation(spark):
    for n in (1, 2, 7, 64, 1000):
        got = spark.range(n).select(mixing.shuffled_index(F.col("id"), F.lit(n), F.lit(5)).alias("i")).collect()
        assert sorted(r.i for r in got) == list(range(n))


def test_near_duplicates_match_brute_force(docs, empty, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 8)  # a tree of several levels even for few rows
    rows = simhash.near_duplicates(docs, max_bits=14).collect()
    prints = {r.fingerprint & (2**64 - 1) for r in rows}
    smallest = {p: min(r.doc_id for r in rows if r.fingerprint & (2**64 - 1) == p) for p in prints}
    changed = True
    while changed:
        changed = False
        for p in prints:
            low = min(smallest[q] for q in prints if (p ^ q).bit_count() <= 14)
            changed, smallest[p] = changed or low < smallest[p], low
    assert all(r.component_id == smallest[r.fingerprint & (2**64 - 1)] for r in rows) and len(rows) == docs.count()
    assert simhash.near_duplicates(empty).count() == 0


def test_trees_find_every_link_and_copy_no_more_with_size():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**64, 60, dtype=np.uint64)
    flips = np.array([[sum(1 << int(b) for b in rng.choice(64, int(rng.integers(0, 5)), replace=False)) for _ in range(25)] for _ in centres], np.uint64)
    points = np.unique(centres[:, None] ^ flips)
    near = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points) <= 4, 1))
    for n in (1000, 300_000, 10**9):
        masks = simhash.bit_blocks(n, 4)
        trees = [simhash.grow_tree(points & m, 4) for m in masks]
        leaves = np.array([simhash.route(points & m, t, 4) for m, t in zip(masks, trees)])
        assert (leaves[:, near[:, 0]] == leaves[:, near[:, 1]]).any(0).all()
    assert [len(simhash.bit_blocks(n, 4)) for n in (10, 50_000, 500_000)] == [5, 5, 5]
    assert simhash.bit_blocks(10, 0)[0] == 2**64 - 1 and simhash.bit_blocks(10, 64) == [0]


def test_fingerprint_is_the_majority_of_the_shingles():
    import xxhash
    text = b"To be or not to be that is the question to be"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    majority = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash_text(text, 4) % 2**64 == majority


def test_fingerprint_uses_the_standard_hash(spark):
    assert simhash.simhash_text(b"One two\tTHREE", 4) == spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    assert simhash.simhash_text(b" \n", 4) == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 7), (5, 5), (900, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(101, 141)} | {7: 3, 900: 3}


def test_rule_ledger_and_ablation(docs, empty):
    assert quality_rules.measure_text("a b c\na b c\n \n\n# é".encode()) == (8, 8, 1, 1, 6, 3)
    assert quality_rules.measure_text(b"a a a a") == (4, 4, 0, 0, 4, 1) and quality_rules.measure_text(b"")[0] == 0
    ledger = quality_rules.rule_ledger(docs)
    assert ledger.columns == docs.columns
    kept = ledger.where(quality_rules.passes("prose")).count()
    report = {r.rule: r for r in quality_rules.ablation(ledger, "prose").collect()}
    failed = ledger.select("ledger.failed").collect()
    few = quality_rules.mask(("few_words",))
    prose = quality_rules.mask(quality_rules.POLICIES["prose"])
    assert report["few_words"].n_failed == sum(bool(r.failed & few) for r in failed)
    assert report["few_words"].n_only_this == sum(r.failed & prose == few for r in failed)
    assert kept == sum(not r.failed & prose for r in failed)
    assert quality_rules.rule_ledger(empty).count() == 0


def test_hilbert_shards(docs, empty):
    grid = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)]).T
    order = np.argsort(hilbert.hilbert_index(list(grid), 3))
    assert set(np.abs(np.diff(grid[:, order], axis=1)).sum(0)) == {1}
    rows = docs.select("doc_id", "source", F.length("text").alias("n"))
    placed = hilbert.curve_shards(rows, ["source", "n"], 7, ["doc_id"]).collect()
    by_shard = [sorted(r.slot for r in placed if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in by_shard) and max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert hilbert.curve_shards(empty.select("doc_id", "source"), ["source"], 3, ["doc_id"]).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    content, coder = open(path, encoding="utf-8").read(), Tokenizer.from_file(path)
    rows = packing.pack(docs, content, most=100, with_ids=True).collect()
    coded = {r[0]: coder.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in odd_documents()}
    sequences = {}
    for r in rows:
        part = np.array(coded[r.doc_id][r.start:r.start + r.length], "<u4")
        assert part.tobytes() == r.ids and zlib.crc32(r.ids) == r.ids_crc32 and len(part) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in s) <= 100 for s in sequences.values())
    assert all(a == sum(n for o, n in s if o < a) for s in sequences.values() for a, _ in s)
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 100 + 1
    assert packing.pack(empty, content).count() == 0
    coded = packing.TokenBytes(packing.byte_vocabulary(content), packing.added_tokens(content))
    for text in ("a  b", " a", "a ", "a \n b", "it 's", "x 12 !?", ""):
        assert np.frombuffer(coded.encode(text), "<u4").tolist() == coder.encode(text, add_special_tokens=False).ids


def test_packing_knows_added_tokens(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    content, coder = open(path, encoding="utf-8").read(), Tokenizer.from_file(path)
    mark = "<|endoftext|>"
    texts = [f"a{mark}b", mark, f"one two {mark} three  {mark}{mark}\n four", f"{mark[:-1]} x {mark}", "<|endof text|>"]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), content, with_ids=True).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: coder.encode(t, add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def test_packing_of_very_long_white_space():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    content, coder = open(path, encoding="utf-8").read(), Tokenizer.from_file(path)
    coded = packing.TokenBytes(packing.byte_vocabulary(content), packing.added_tokens(content))
    for text in (" " * 2_000_000, "a" + " " * 1_000_000 + "b  c", "a" + "\n" * 6000 + "b" + " \n" * 4000 + "d", "x" + "\u3000" * 6000 + "<|endoftext|>"):
        assert np.frombuffer(coded.encode(text), "<u4").tolist() == coder.encode(text, add_special_tokens=False).ids


def test_fingerprints_tell_shared_text(docs, empty):
    swap = lambda a, b: a[:len(a) - len(a) // 2] + b[:len(a) // 2]
    found = digests.compare_neighbours(docs, swap, part_bytes=2000).collect()
    ordered = sorted((r[0], r[1] or "") for r in odd_documents())
    expect = [(i, a, swap(a, b)) for (i, a), (_, b) in zip(ordered, ordered[1:] + ordered[:1])]
    assert sorted((r.doc_id, r.text, r.edited) for r in found) == sorted(expect)
    long = [r for r in found if len(r.text) > 300 and r.text != r.edited]
    assert np.mean([r.near_edited for r in long]) > 0.35 > 0.2 > np.mean([r.near_next for r in long])
    assert digests.compare_neighbours(empty, swap).count() == 0
    same = digests.digest([b"", b"", b"abc" * 50], np.arange(801))
    assert same[0] == same[1] and digests.likeness(same[0], same[1]) == 1.0


def test_trees_learn_held_out_labels(spark):
    rng = random.Random(5)
    clean = lambda: " ".join(rng.choice("one two three four five six seven".split()) + rng.choice("abcdefgh") for _ in range(40))
    rows = [(clean(), 1) if i % 2 else (clean().replace(" ", " ### "), 0) for i in range(300)] + [(None, None), ("", 1)]
    model = boosted_trees.fit_quality(spark.createDataFrame(rows[:200], "text string, label int"))
    scored = spark.createDataFrame(rows[200:], "text string, label int").select("label", boosted_trees.quality_score(model).alias("s")).collect()
    assert all((r.s > 0.5) == r.label for r in scored[:100]) and all(0 <= r.s <= 1 for r in scored)
    nothing = boosted_trees.fit_quality(spark.createDataFrame([], "text string, label int"))
    assert nothing.score(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_toxicity_knows_misspellings(spark):
    """The insults are made up for the test."""
    rng = random.Random(6)
    plain = lambda: [rng.choice("sun rain road tree lake bird stone wind".split()) + rng.choice("abcdefgh") for _ in range(50)]
    rude = lambda w: " ".join(plain()[:30] + [w] + plain())
    rows = [(rude("grumblefool"), 1) if i % 2 else (" ".join(plain()), 0) for i in range(400)] + [(None, 0), ("", 0)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    tests = [(rude("grumblefoool"), 1), (rude("Grumblfool"), 1), (" ".join(plain()), 0), (None, 0), ("", 0)]
    scores = [r.s for r in spark.createDataFrame(tests, "text string, label int").coalesce(1).select(toxicity.toxicity_score(model).alias("s")).collect()]
    assert min(scores[:2]) > 0.3 > max(scores[2:])  # the cut that the scoring job uses


def test_replies_are_linked_and_unquoted(spark):
    """Made-up messages."""
    rows = [(1, 0, "Hello there\nHow are you?"), (1, 1, "> Hello there\n>  how ARE you?\nFine."), (1, 2, "> > Hello there\n> Fine.\n\nGood"),
            (1, 3, "Another matter"), (1, 4, "> nobody wrote this\nHm"), (2, 0, None), (None, 1, "> Hello there\nx")]
    found = {(r.conv_id, r.turn): r for r in quotes.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert [(found[1, k].reply_to, found[1, k].thread, found[1, k].text) for k in range(5)] == [
        (None, 0, "Hello there\nHow are you?"), (0, 0, "Fine."), (1, 0, "Good"), (None, 3, "Another matter"), (None, 4, "Hm")]
    assert found[2, 0].text == "" and found[None, 1].text == "x" and len(found) == len(rows)
    assert (found[1, 2].n_quoted, found[1, 2].n_linked, found[1, 4].n_linked) == (2, 2, 0)


def test_messages_at_one_position_keep_their_own_links(spark):
    """Made-up messages."""
    rows = [(1, 0, "Hello"), (1, 1, "> Hello\nYes"), (1, 1, "> Hello\nYes"), (1, 1, "No"), (1, 2, "> Yes\n> > Hello\n> who?\nOh")]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert sorted((r.turn, r.text, r.reply_to, r.thread, r.n_quoted, r.n_linked) for r in found) == [
        (0, "Hello", None, 0, 0, 0), (1, "No", None, 1, 0, 0), (1, "Yes", 0, 0, 1, 1), (1, "Yes", 0, 0, 1, 1), (2, "Oh", 1, 0, 3, 2)]


def test_stages_keep_documents_with_null_and_shared_ids(spark):
    """Made-up texts; the last row is a copy of the one before it."""
    import corpus_pipeline
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60)) for _ in range(6)]
    rows = list(zip([None, None, 4, 4, 7, None, 3, 3], [*texts, texts[4], texts[4]], ["web"] * 8))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    key = lambda rows: sorted(map(str, map(tuple, rows)))
    assert key(corpus_pipeline.near_dedup(spark, docs, "").collect()) == key([*rows[:4], *rows[5:7]])
    assert key(corpus_pipeline.source_mix(spark, docs, "").collect()) == key(rows)


def test_copies_of_a_text_count_once_in_training(spark, scratch, monkeypatch):
    """Made-up texts, most of them copies of one."""
    from conceptspace.llm import jobs
    rows = [(i, "copy" if i < 50 else f"text {i}", i % 2) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    chosen = jobs._labelled(docs, scratch, "toxic", F.lit(True), {"label = 1": 6, "label = 0": 6}).collect()
    assert sorted(map(tuple, chosen)) == sorted({r[1:] for r in rows})
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.extend(zip(texts, labels.tolist())))
    monkeypatch.setattr(boosted_trees, "grow", lambda x, y: len(y))
    labelled = spark.createDataFrame([r[1:] for r in rows], "text string, label int")
    toxicity.fit_toxicity(labelled, most_rows=6)
    assert sorted(seen) == sorted({(t.encode(), k) for _, t, k in rows})
    assert boosted_trees.fit_quality(labelled) == 12


def test_columns_named_like_internal_ones_are_kept(spark):
    """Made-up texts; the extra columns have the names that the operators use themselves."""
    import corpus_pipeline
    names = "_key _part _owner top _row row _name _words _runs c0 c1 ledger _ledger curve rank _rank _range fingerprint id".split()
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60))
    rows = [(i, text(), "web", i, *names) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, turn long, " + ", ".join(f"`{n}` string" for n in names))
    key = lambda df: sorted(map(str, map(tuple, df.select(*docs.columns).collect())))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert key(stage(spark, docs, "")) == key(docs), name
    assert key(quotes.link_replies(docs, "source")) == key(docs)
    assert key(hilbert.curve_shards(docs, ["source", "doc_id"], 2, ["doc_id"])) == key(docs)
