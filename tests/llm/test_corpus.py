"""Corpus jobs against plain restatements of what they promise, on small texts made up for the tests."""

import dataclasses
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from consentlake.llm import (
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    near_copies,
    phrase_dedup,
    pieces,
    secrets,
    suffix_dedup,
    toxicity,
)
from consentlake.llm.components import components
from consentlake.llm.repeats import Windows, mark_repeats
from consentlake.llm.removal import without_repeats
from consentlake.llm.tables import Workspace

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi xo zu é ß 日".split()


def _words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, and rows that are null, empty or one long word."""
    rng = random.Random(5)
    passage, out = _words(rng, 70), [None, "", " \n\t ", "x" * 5000, "one two", "One  two", "a", "日本 語" * 30]
    for i in range(60):
        own = _words(rng, rng.choice([3, 30, 120, 400]))
        out.append(" ".join(own))
        if i % 3 == 0:
            out.append("\n".join([" ".join(own[:40]), " ".join(passage), " ".join(own[40:])]))
        if i % 4 == 0:
            edited = own.copy()
            edited[len(own) // 2] = "changed"
            out += [" ".join(edited), "  ".join(own)]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column whose name the jobs use themselves."""
    return spark.createDataFrame([(i, t, "kept") for i, t in texts], "doc_id long, text string, hash string").repartition(3)


def _without_windows(texts, units, size):
    first, out = {}, {}
    for i, text in texts:
        u = units(text or "")
        gone = [False] * len(u)
        for p in range(len(u) - size + 1):
            if first.setdefault(tuple(u[p : p + size]), i) < i:
                gone[p : p + size] = [True] * size
        out[i] = (len(u), sum(gone), [x for x, g in zip(u, gone) if not g])
    return out


@pytest.mark.parametrize("crowded", [1, 500_000])
@pytest.mark.parametrize("words", [False, True])
def test_repeated_windows_are_removed(docs, texts, words, crowded):
    module = phrase_dedup if words else suffix_dedup
    spec = Windows(50, 8 if words else 16, words, crowded)
    rows = without_repeats(mark_repeats(docs, spec, module.matcher(spec), group=40, passes=2), words).collect()
    units = (lambda t: [w.encode() for w in SPACE.split(t) if w]) if words else (lambda t: list(t.encode()))
    expected = _without_windows(texts, units, 50)
    assert len(rows) == len(texts)
    for r in rows:
        n, removed, kept = expected[r.doc_id]
        assert (r.n_units, r.n_removed, bytes(r.kept)) == (n, removed, b" ".join(kept) if words else bytes(kept))


def test_near_copies_link_exactly(docs, texts):
    def shingles(text):
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in SPACE.split(text or "") if x]
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    expected = {(i, len(sets[i]), root[i]) for i in sets}
    for region in (near_copies.REGION, 20):  # all in one task, and around pivots by all tasks
        assert {tuple(r) for r in near_copies.near_copy_groups(docs, region=region).collect()} == expected


def test_regions_join_like_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(20):
        base = rng.choice(1000, 40, replace=False)
        sets = [np.unique(np.concatenate([base[rng.random(40) < 0.9], rng.choice(1000, rng.integers(1, 9))])).astype(np.uint64) for _ in range(25)]
        near = [[100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)) for b in sets] for a in sets]
        reach = np.linalg.matrix_power(np.array(near, float), 25) > 0
        assert (near_copies.join_region(sets, 75) == reach.argmax(1)).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.a: r.b for r in found} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)}


def test_exact_copies_keep_the_longest(docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i))
    expected = {(i, min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.find_copies(docs).collect()} == expected


def test_exact_copies_among_large_and_missing_ids(spark):
    """Made-up copies whose ids differ only past the exact range of a float, next to rows without an id."""
    big = 2**53
    rows = [(big + 1, "a b"), (big + 3, "ab"), (None, "a  b  "), (None, "c"), (None, "c "), (big + 5, "d"), (-(2**63), "e"), (7, "e")]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(2))
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == Counter({
        (big + 1, big + 1, 3, True): 1, (big + 3, big + 1, 3, False): 1, (None, big + 1, 3, False): 1, (None, None, 2, True): 2,
        (big + 5, big + 5, 1, True): 1, (-(2**63), -(2**63), 2, True): 1, (7, -(2**63), 2, False): 1,
    })


def test_digest_index_grows_and_forgets():
    digests = [hashlib.sha256(b"%d" % i).digest() for i in range(5000)]
    index = exact_dedup.DigestIndex(8)
    assert not index.insert(digests[:3000]).any()
    assert index.insert(digests[2900:]).sum() == 100
    index.delete(digests[:1000])
    assert index.contains(digests).tolist() == [False] * 1000 + [True] * 4000


def test_filter_answers_for_digests_before(monkeypatch):
    digests, hits = [hashlib.sha256(b"%d" % i).digest() for i in range(10_000)], []
    contains = exact_dedup.CuckooFilter.contains
    monkeypatch.setattr(exact_dedup.CuckooFilter, "contains", lambda self, keys: hits.append(contains(self, keys)) or hits[-1])
    known = exact_dedup.DigestIndex(20_000).insert(digests * 2)
    assert known.tolist() == [False] * 10_000 + [True] * 10_000
    assert np.concatenate(hits)[-7_000:].all() and np.concatenate(hits)[:10_000].mean() < 0.01


def test_repeated_lines_go_wherever_they_stand(spark):
    rng = random.Random(1)
    block = [" ".join(_words(rng, 6)) for _ in range(40)]
    rows = [(1, "\n".join(block)), (2, "\n".join(["new first line", *block, "new last line"])), (3, None), (4, ""), (5, "alone")]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].n_removed == 0 and found[1].kept == rows[0][1]
    assert found[2].n_removed > 20
    assert found[2].kept.startswith("new first line") and found[2].kept.endswith("new last line")
    assert (found[3].n_lines, found[3].kept, found[4].kept, found[5].kept) == (0, "", "", "alone")


def test_short_repeated_blocks_of_lines_go_whole(spark):
    """Made-up blocks of 2 to 8 lines between lines that stand nowhere else."""
    rng = random.Random(13)
    line = lambda: " ".join(_words(rng, 6))
    blocks, rows = [[line() for _ in range(n)] for n in range(2, 9) for _ in range(5)], []
    for i, block in enumerate(blocks * 2):
        rows.append((i, "\n".join([f"before {i}", *block, f"after {i}"])))
    parts = [(1000 + i, f"start {i}\n" + "\n".join(block[1:3]) + f"\nend {i}") for i, block in enumerate(blocks) if len(block) > 3]
    rows += [*parts, (2000, "same\nsame\nsame\nsame"), (2001, "\nempty first line\n")]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    n = len(blocks)
    assert all(found[i].kept == rows[i][1] for i in range(n))
    assert all((found[i + n].kept, found[i + n].n_removed) == (f"before {i + n}\nafter {i + n}", len(b)) for i, b in enumerate(blocks))
    assert all((found[i].kept, found[i].n_removed) == (f"start {i - 1000}\nend {i - 1000}", 2) for i, _ in parts)
    assert (found[2000].kept, found[2001].kept) == ("same\nsame\n", rows[-1][1])


def test_benchmark_items_are_found_in_long_texts(spark):
    rng = random.Random(2)
    items = [(i, " ".join(_words(rng, 20 + i))) for i in range(30)]
    filler = lambda: " ".join(_words(rng, 3000))
    rows = [(i, f"{filler()} {t.upper() if t.isascii() else t} {filler()}") for i, t in items] + [(100 + i, filler()) for i in range(10)] + [(200, None), (201, "")]
    found = decontamination.find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(i, i, 1.0) for i, _ in items}


def test_benchmark_items_are_found_in_parts(spark):
    """Each item stands in distant parts of a long text; shingles across the gaps are missing."""
    rng = random.Random(14)
    items, rows = [(i, _words(rng, 59 if i < 20 else 120)) for i in range(40)], []
    for i, words in items:
        size = -(-len(words) // (3 if i < 20 else 4))
        parts = [" ".join(words[k : k + size]) for k in range(0, len(words), size)]
        rows.append((i, " ".join(x for part in parts for x in (" ".join(_words(rng, 1500)), part))))
    found = decontamination.find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.n_shingles - r.n_found) for r in found.collect()} == {(i, i, 8 if i < 20 else 12) for i, _ in items}


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(4)
    word = {"aa": "ka ki ku ta ti".split(), "bb": "ob eb ub or er".split(), "cc": "szy chr prz trz".split()}
    rows = [(i, " ".join("".join(rng.choices(word[lang], k=3)) for _ in range(40)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 -", None), (92, "", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 30"))
    found = {r.doc_id: r.lang_pred for r in language.label_languages(docs, model).collect()}
    assert found == {i: lang for i, _, lang in rows} | {90: "und", 91: "und", 92: "und"}
    nothing = language.label_languages(docs, language.fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_texts_far_from_every_learned_language_are_foreign(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(docs)
    assert language.label_languages(docs, model).where("foreign").isEmpty()
    mixed = [" ".join(r.text for r in docs.where(F.col("lang") == lang).limit(2).collect()) for lang in ("en", "fr")]
    other = [(4, " ".join(mixed)), (1, "我们的数据处理需要很大的计算能力和时间" * 5), (2, "Быстрая коричневая лиса прыгает через ленивую собаку и бежит дальше в лес."), (3, "我们")]
    found = language.label_languages(spark.createDataFrame(other, "doc_id long, text string"), model)
    assert {r.doc_id: r.foreign for r in found.collect()} == {1: True, 2: True, 3: False, 4: False}


def test_corpus_without_labels_keeps_its_texts(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_languages(spark, docs, str(tmp_path)).collect()] == [1]


def test_codewords_are_far_apart():
    for n in (1, 2, 4, 7, 12):
        codes = language.codewords(n)
        assert len(codes) == n
        assert all((codes[i] != codes[j]).sum() >= codes.shape[1] // 4 for i in range(n) for j in range(i))


def test_segments_are_the_best_ones_left():
    def best_first(w, a, b):
        top, where = 1e-9, None
        for i in range(a, b):
            for j in range(i + 1, b + 1):
                if (s := w[i:j].sum()) > top + 1e-9:
                    top, where = s, (i, j)
        return [*best_first(w, a, where[0]), (*where, top), *best_first(w, where[1], b)] if where else []

    rng = np.random.default_rng(0)
    for _ in range(100):
        w = rng.normal(size=rng.integers(0, 12))
        assert [x[:2] for x in toxicity.segments(w)] == [x[:2] for x in best_first(w, 0, len(w))]


def test_toxic_words_are_learned(spark):
    rng = random.Random(6)
    bad = ["grumblo", "snarfix", "blethor"]  # stand for insults
    rows = []
    for i in range(400):
        w = _words(rng, rng.randint(20, 60))
        if i % 4 == 0:
            w[3:3] = rng.choices(bad, k=3)
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    docs, labels = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((found[i].score >= 0.5) == bool(t) for i, _, t in rows if i >= 300)
    assert found[900].score < 0.5 and found[901].passages == []


def test_secrets_are_told_from_other_numbers(spark):
    rng = random.Random(8)
    token = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = []  # made-up credentials and card-like numbers
    for i in range(200):
        lead, value = ("token =", f'"{token(40)}"') if i % 2 else ("paid with", "".join(rng.choices("0123456789", k=16)))
        rows.append((i, f"some words {lead} {value} and more"))
    found = secrets.with_features(secrets.find_candidates(spark.createDataFrame([*rows, (500, None), (501, "no digits here")], "doc_id long, text string")))
    forest = secrets.fit_forest(found.where("doc_id < 150").withColumn("label", secrets.label_by_format()))
    judged = {r.doc_id: r.score for r in secrets.judge(found, forest).collect()}
    assert set(judged) == set(range(200)) and all((judged[i] > 0.5) == bool(i % 2) for i in range(150, 200))


def test_secrets_of_any_form_are_found_by_their_name(spark):
    rng = random.Random(16)
    token = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    forms = [lambda: f'token = "{token(40)}"', lambda: f"paid with {rng.randrange(10**15, 10**16)}", lambda: f"password: {''.join(rng.choices('abcdefgh', k=8))}", lambda: f"call 0{rng.randrange(10**11, 10**12)}"]
    learn = [(i, forms[i % 4]()) for i in range(100)]  # made-up credentials, card-like numbers and telephones
    cases = {  # made-up credentials: text, then value and place
        200: ('log in with password = "hunter2" today', "hunter2", 5),
        201: ('password = "Blue-Horse!42"', "Blue-Horse!42", 2),
        202: ("API_KEY=QwErTyUiOpAsDfGh next", "QwErTyUiOpAsDfGh", 0),
        203: ("a  b\nDB_PASSWORD: 'two  words' c", "two  words", 3),
        204: ('{"secret_key": "x#1"}', "x#1", 1),
        205: ("my passphrase: zebra, then more", "zebra", 2),
    }
    texts = [*learn, *((i, c[0]) for i, c in cases.items()), (300, 'pass = "p!" and token = "q q" and secret = "r"'), (301, 'password = ""')]
    found = secrets.with_features(secrets.find_candidates(spark.createDataFrame(texts, "doc_id long, text string")))
    forest = secrets.fit_forest(found.where("doc_id < 100").withColumn("label", secrets.label_by_format()))
    rows = secrets.judge(found, forest).where("doc_id >= 200").collect()
    assert {(r.doc_id, r.token, r.word) for r in rows} == {(i, *c[1:]) for i, c in cases.items()} | {(300, "p!", 2), (300, "q q", 6), (300, "r", 11)}
    assert len(rows) == len(cases) + 3 and all(r.score > 0.5 for r in rows)


def test_pieces_decode_to_the_exact_text(docs, texts):
    path = pieces.default_model()
    odd = [(900, "▁ literal ▁▁ mark"), (901, "\x00\x01 tab\tend "), (902, "😀" * 40)]
    both = docs.select("doc_id", "text").unionAll(docs.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    found = {r.doc_id: r for r in pieces.decode_ids(pieces.encode_texts(both, path), path).collect()}
    assert {i: r.decoded for i, r in found.items()} == {i: t or "" for i, t in [*texts, *odd]}


def test_ids_are_those_of_the_model(docs, texts, data_root):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(2)
    odd = ["".join(rng.choices([*"ab e\n\t 日本é.,1", "the", "aa", "ing", "  ", "本語" * 20, "ab" * 30], k=rng.randint(1, 60))) for _ in range(1000)]
    spark = docs.sparkSession
    rows = spark.createDataFrame(list(enumerate([*odd, *(t for _, t in texts)])), "doc_id long, text string")
    for some in (rows, spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")):
        expected = {r.doc_id: model.encode(r.text or "") for r in some.collect()}
        assert {r.doc_id: r.ids for r in pieces.encode_texts(some, pieces.default_model()).collect()} == expected


def test_segmentation_has_the_highest_score():
    merges = pieces.Vocabulary.load(pieces.default_model())
    vocabulary = dataclasses.replace(merges, neighbours=None, scores=-np.log(10.0 - merges.scores))
    score = {int(k): s for k, s in zip(vocabulary.keys, vocabulary.scores)}
    of_id = dict(zip(vocabulary.ids.tolist(), vocabulary.scores))
    for word in ["▁the", "▁unbelievable", "▁transformation", "▁naïve", "▁a"]:
        best = [0.0] + [-np.inf] * len(word)
        for j in range(1, len(word) + 1):
            for i in range(max(0, j - vocabulary.longest), j):
                best[j] = max(best[j], best[i] + score.get(pieces._hash_text(word[i:j]), -np.inf))
        data = np.frombuffer(word[1:].encode(), np.uint8)
        ids, _ = pieces.encode(data, np.array([0, len(data)]), vocabulary)
        assert sum(of_id[i] for i in ids.tolist()) == pytest.approx(best[-1])


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (
        suffix_dedup.remove_repeated_strings(none), phrase_dedup.remove_repeated_passages(none), near_copies.near_copy_groups(none),
        exact_dedup.find_copies(none), line_dedup.remove_repeated_lines(none), decontamination.find_contaminated(none, items),
        toxicity.score_toxicity(none, model), secrets.find_candidates(none), pieces.tokenize(none),
    ):
        assert result.count() == 0


def test_pipeline_keeps_one_of_each_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    texts = Counter(SPACE.sub("", r.text) for r in kept.select("text").collect())
    assert max(texts.values()) == 1
    ids = corpus_pipeline.run(spark, folder)
    assert {(r.doc_id, r.text_sha256) for r in ids.collect()} == {(r.doc_id, r.d) for r in kept.select("doc_id", F.sha2("text", 256).alias("d")).collect()}


def test_pipeline_decides_row_by_row(spark, tmp_path):
    """Made-up rows that share an id, with equal or different texts, and rows without one."""
    rng = random.Random(15)
    a, b, c, d, e, item = (" ".join(_words(rng, 80)) for _ in range(6))
    kept = [(1, a), (2, b), (3, c), (None, d), (4, f"{e} more")]
    gone = [(1, a), (3, b), (None, d), (None, f"{c} more"), (None, e), (None, f"some words {item}"), (3, item), (None, "12 -"), (1, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(*r, "aa") for r in kept + gone], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(kept)


def test_large_regions_are_divided(spark):
    """Texts made up around a few templates: some link, some are just too far, so pivots part them or blocks must."""
    rng = random.Random(11)
    rows = []
    for template in [_words(rng, 120) for _ in range(3)]:
        for _ in range(40):
            own = template.copy()
            for i in rng.sample(range(24), rng.choice([1, 2, 4, 8])):  # five shingles change with each word
                own[i * 5] = "".join(rng.choices(SYLLABLES, k=6))
            rows.append((len(rows), " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, *divided = ({tuple(r) for r in near_copies.near_copy_groups(docs, region=n).collect()} for n in (near_copies.REGION, 3000, 400))
    assert len({r[2] for r in whole}) > 3
    assert divided == [whole, whole]


def test_texts_of_one_document_link_through_it(spark):
    rng = random.Random(12)
    a, b = _words(rng, 80), _words(rng, 80)
    rows = [(5, " ".join(a)), (5, " ".join(b)), (5, None), (7, " ".join([*a, "more"])), (8, " ".join([*b, "more"])), (9, "alone")]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 5), (7, 5), (8, 5), (9, 9)}
