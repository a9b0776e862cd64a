"""Corpus operations against brute-force versions on small, odd tables made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import decontamination, exact_duplicates, language, language_model, licenses, mixing, near_duplicates, quality, queries, recurrent, repeated_passages, token_files
from revlens.llm.storage import new_folder

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


PASSAGE = prose(60, 1)
TEXTS = [
    prose(80, 2), prose(80, 2), prose(80, 2) + "  ", prose(120, 3) + " " + PASSAGE, PASSAGE + " " + prose(90, 4),
    prose(200, 5), " ".join(["again"] * 90), "", None, " \n\t", "é́ ñ 12  a\n b", "one two", "One, two!", prose(3000, 6),
    "Released under the MIT License. And cc by, twice cc by", "x<|endoftext|> y",
]
ROWS = [(i, t, ["b", "a", None][i % 3], "clash") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    # "row", "key" and the like are names that the operations use themselves
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, source string, row string").withColumn("key", F.lit(1)).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, empty):
    groups = {}
    for i, t, *_ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert {(r.id, r.keep_id, r.group_size, r.kept, r.key.hex()) for r in found} == expected
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_repeated_rows_keep_one(spark):
    same = spark.createDataFrame([(1, "a b")] * 3 + [(None, "ab")], "doc_id bigint, text string")
    found = exact_duplicates.exact_duplicates(same).collect()
    assert [r.keep_id for r in found] == [1] * 4 and sum(r.kept for r in found) == 1


def test_repeated_passages_byte_for_byte(docs, empty):
    seen, expected = set(), {}
    for i, t, *_ in ROWS:
        data = (t or "").encode()
        gone = set()
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone.update(range(s, s + 100))
            seen.add(data[s : s + 100])
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_near_duplicates(spark, docs, empty):
    words = prose(200, 9).split()
    copies = [" ".join(["changed" if k == at else w for k, w in enumerate(words)]) for at in (10, 90, 150)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + k, t) for k, t in enumerate(copies)], "doc_id bigint, text string"))
    group = {r.id: (r.group_id, r.group_size) for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert {group[i] for i in (100, 101, 102)} == {(100, 3)}
    assert {group[i] for i in (0, 1, 2)} == {(0, 3)} and {group[i] for i in (11, 12)} == {(11, 2)}
    assert all(group[i] == (i, 1) for i in (3, 4, 5, 6, 7, 8, 9, 10, 13, 14, 15))
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.columns == ["doc_id", "text"] and kept.count() == table.count() - 5
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def edited(words: list[str], places: range, mark: str) -> list[str]:
    return [f"{w}{mark}" if i in places else w for i, w in enumerate(words)]


def test_similar_families_of_near_duplicates_are_one_group(spark):
    rows = []
    for table in range(12):
        base = prose(400, 100 + table).split()
        # each text has one word of its own; five more words tell the families apart
        for first, family in ((5, base), (25, edited(base, range(20, 370, 70), "x"))):
            rows += [" ".join(edited(family, range(k, k + 1), "y")) for k in range(first, first + 370, 37)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.id: r.group_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert found == {i: i // 20 * 20 for i in range(len(rows))}


def test_repeating_a_line_does_not_hide_near_duplicates(spark):
    rows = []
    for table in range(10):
        words = prose(300, 300 + table).split()
        rows += [" ".join(words), " ".join([*words[:100], *words[90:100] * 60, *words[100:200], "changed", *words[201:]])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")).collect()
    assert {r.id: r.group_id for r in found} == {i: i // 2 * 2 for i in range(len(rows))}


def test_all_groups_of_a_crowded_band_value_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SIDE", 4)
    # value 1: a group of 10 and 9 single documents; value 2: one group only; value 3: few documents
    values = [(r, 1) for r in range(19)] + [(r, 2) for r in range(10)] + [(r, 3) for r in (0, 1, 17)]
    roots = spark.createDataFrame([(r, 0) for r in range(10)], "node bigint, root bigint")
    sides = {}
    for r in near_duplicates._facing_sides(spark.createDataFrame(values, "row bigint, value bigint"), roots).collect():
        sides.setdefault((r.value, r.x, r.y), ([], []))[r.second].append(r.row)
    met = [(value, *sorted(pair)) for (value, x, y), (a, b) in sides.items() for pair in (product(a, b) if x < y else combinations(a, 2))]
    singles = {(1, a, b) for a, b in combinations(range(19), 2) if b > 9}
    assert len(met) == len(set(met)) and set(met) == singles | {(3, 0, 1), (3, 0, 17), (3, 1, 17)}
    assert max(len(a) + len(b) for a, b in sides.values()) < 19


def test_benchmark_leaks(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, prose(40, 77)), (3, "one two"), (4, None), (5, "")], "item_id bigint, text string")
    found = decontamination.find_leaks(docs, items)
    assert {(r.id, r.item_id, r.similarity) for r in found.collect()} == {(3, 1, 1.0), (4, 1, 1.0), (11, 3, 1.0), (12, 3, 1.0)}
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 4
    assert decontamination.find_leaks(empty, items).count() == 0 and decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_every_window_similar_to_an_item_is_found(spark):
    rng = random.Random(11)
    items = {k: prose(rng.randint(25, 70), 500 + k).split() for k in range(12)}
    items[12] = items[0][:20] * 2
    texts = {}
    for i in range(150):
        part = list(items[i % 13])
        for _ in range(rng.randint(0, 2)):
            part[rng.choice([1, 2, -2, -3, rng.randrange(len(part))])] = "changed"
        at = rng.randrange(len(part))
        part[at:at] = ["inserted"] * rng.randint(0, 4)
        texts[i] = prose(rng.choice([0, 3, 40]), i).split() + part[rng.randint(0, 3) :] + prose(rng.choice([0, 3, 40]), i + 1000).split()
    grams = lambda words: [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
    expected = {}
    for (i, text), (k, item) in product(texts.items(), items.items()):
        own, wanted = grams(text), Counter(grams(item))
        n = wanted.total()
        for start in range(max(1, len(own) - n + 1)):
            window = Counter(own[start : start + n])
            similarity = (window & wanted).total() / (window | wanted).total()
            if similarity >= 0.8:
                expected[i, k] = max(similarity, expected.get((i, k), 0))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id int, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id int, text string")
    found = {(r.id, r.item_id): r.similarity for r in decontamination.find_leaks(table, benchmark).collect()}
    assert len(expected) > 50 and any(s < 0.84 for s in expected.values()) and found == pytest.approx(expected)


def test_licenses(docs, empty):
    found = {r.id: r for r in licenses.scan_licenses(docs).collect()}
    r = found[14]
    assert len(found) == len(ROWS) and (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (11, 3, 3, 9, "cc-by,mit", "cc-by,mit")
    assert all((x.n_base, x.first_word, x.labels, x.score) == (0, None, "", 0.0) for i, x in found.items() if i != 14)
    assert licenses.scan_licenses(empty).count() == 0


def test_shifted_notice_is_found(spark):
    notice = next(iter(licenses.NOTICES)).split()
    text = " ".join(["intro"] * 5 + notice[:9] + ["inserted"] + notice[9:])
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert found.labels == "mit" and found.n_base == 0 and found.score < 1


def test_each_notice_names_its_own_licence(spark):
    rows = [(i, f"{prose(9, i)} {notice} {prose(9, i + 1)}") for i, notice in enumerate(licenses.NOTICES)]
    rows.append((99, " ".join([*licenses.NOTICES, *licenses.NOTICES])))
    found = {r.id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, label in enumerate(licenses.NOTICES.values()):
        base = set(filter(None, found[i].base_labels.split(",")))
        assert set(found[i].labels.split(",")) == {label} | base, rows[i]
        assert found[i].score == 1
    assert set(found[99].labels.split(",")) == set(licenses.NOTICES.values())


def test_mixing(spark, empty):
    rows = [(i, prose(5 + i % 90, i), ["a", "b", "c", None][min(3, i % 9)]) for i in range(600)] + [(1000, None, "z")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 3 and r.size == len((r.doc.text or "").split())
        taken[r.doc.source] += r.size * r.copies
        size[r.doc.source] += r.size
        target[r.doc.source] = r.target
    assert len(mixed) == len(rows) and sum(target.values()) == pytest.approx(sum(size.values()))
    # weights 1, 2, 3, 1 and 2 go to a, b, c, z and null; b, c and z reach their caps
    assert target["z"] == 0 and all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    free = [s for s in size if target[s] < 3 * size[s] - 1e-6]
    weight = {"a": 1, "b": 2, "c": 3, None: 2}
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)
    assert mixing.mix_sources(empty).count() == 0


def shuffled_with_text(frame) -> int:
    """How many shuffles of a query carry the documents' texts."""
    mode = frame.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", frame._jdf.queryExecution().explainString(mode))
    assert inputs
    return sum(bool(re.search(r"\b(text|doc)#", columns)) for columns in inputs)


def test_mixing_shuffles_texts_once_and_only_if_they_are_returned(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert shuffled_with_text(queries.source_mix(spark, str(tmp_path))) == 0
    assert shuffled_with_text(mixing.mixed_documents(spark.read.parquet(str(tmp_path / "documents.parquet")))) == 1


def test_mixing_keeps_missing_and_empty_sources_apart(spark):
    # repeated and missing ids, and columns named like those that mixing works with
    rows = [(i % 50 or None, prose(3 + i % 40, i) if i % 7 else None, [None, "", "a"][i % 3], i) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint").withColumns({"no_source": F.col("size"), "copies": F.col("size")})
    mixed = mixing.mix_sources(table).collect()
    assert sorted(r.doc.size for r in mixed) == list(range(300))
    assert all(tuple(r.doc) == (*rows[r.doc.size], r.doc.size, r.doc.size) for r in mixed)
    words = Counter()
    for r in mixed:
        words[r.doc.source] += r.size
    assert all(r.source_size == words[r.doc.source] for r in mixed) and len(words) == 3
    taken = Counter({r.doc.size: r.copies for r in mixed if r.copies})
    assert Counter(r.size for r in mixing.mixed_documents(table).collect()) == taken


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, expected, start = Tokenizer.from_str(definition), [], 0
    for i, t, *_ in ROWS:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    folder = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, definition, 0)
    assert sorted(map(tuple, token_files.read_documents(spark, folder).collect())) == expected
    assert {r.doc_id: r.ids_crc32 for r in token_files.read_checksums(spark, folder).collect()} == {i: zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)) for i, _, _, ids in expected}
    token_files.write_token_files(empty, folder + "-empty", definition, 0)
    assert token_files.read_documents(spark, folder + "-empty").count() == 0


def test_quality_separates_held_out_texts(spark):
    bad = lambda i: " ".join(w.upper() + "!!" for w in prose(40, i).split())
    rows = [(i, bad(i) if i % 4 == 0 else prose(60, i)) for i in range(800)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(600)] + [(1, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(table, quality.fit_classifier(table, labels)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 4 != 0) for i in range(600, 800)) > 190
    nothing = quality.fit_classifier(table, labels.limit(0))
    assert {r.score for r in quality.score_quality(table, nothing).collect()} == {0.5}


def test_language_model_learns_order(spark, docs, empty):
    # made-up texts in which each word decides the next
    cycle = lambda k: " ".join(["red", "green", "blue", "black"][(k + j) % 4] for j in range(60))
    table = spark.createDataFrame([(i, cycle(i)) for i in range(1200)], "doc_id bigint, text string")
    found = language_model.score_likelihood(table, F.col("doc_id") % 10 != 0).where("NOT learn").collect()
    assert len(found) == 120 and sum(r.score for r in found) > sum(r.base_score for r in found)
    assert {r.id: r.n_tokens for r in language_model.score_likelihood(docs, F.lit(True)).collect()} == {i: len((t or "").split()) + 1 for i, t, *_ in ROWS}
    assert language_model.score_likelihood(empty, F.lit(True)).count() == 0


def test_training_reads_whole_texts_and_carries_the_state(monkeypatch):
    # text k repeats symbol k, which tells the columns of a window apart
    texts, network, windows = [np.full(n, k) for k, n in enumerate((1, 32, 33, 300, 40), 1)], recurrent.Network(7), []
    gradients = network.gradients
    monkeypatch.setattr(network, "gradients", lambda *window: windows.append(window) or gradients(*window))
    monkeypatch.setattr(recurrent.Adam, "update", lambda *_: None)
    assert recurrent.train(network, texts, batch=2) == 406
    read = Counter()
    for inputs, targets, mask, state in windows:
        for j, text in enumerate(targets[0].tolist()):
            before = np.array([0, *[text] * read[text]])[:-1, None]
            reached = network.run(before, np.zeros((1, recurrent.HIDDEN), np.float32))[-1] if read[text] else 0
            assert np.allclose(state[j], reached, atol=1e-5)
            read[text] += int(mask[:, j].sum())
    assert read == {k: len(t) for k, t in enumerate(texts, 1)} and len(windows) > 5


def test_gradients_equal_differences_of_the_loss():
    rng, network = np.random.default_rng(3), recurrent.Network(11)
    inputs, targets, state = rng.integers(0, 11, (6, 5)), rng.integers(0, 11, (6, 5)), rng.normal(0, 0.5, (5, recurrent.HIDDEN)).astype(np.float32)
    mask = rng.random((6, 5)) < 0.8
    loss = lambda: -network.predict(network.run(inputs, state)[mask], targets[mask]).astype(float).mean()
    found, _ = network.gradients(inputs, targets, mask, state)
    for name, values in network.values.items():
        direction, step = rng.normal(0, 1, values.shape).astype(np.float32), 0.005
        network.values[name] = values + step * direction
        above = loss()
        network.values[name] = values - step * direction
        below = loss()
        network.values[name] = values
        assert (above - below) / (2 * step) == pytest.approx((found[name] * direction).sum(), rel=0.03, abs=2e-3), name


def test_later_windows_use_the_memory_of_the_first():
    rng, network = np.random.default_rng(4), recurrent.Network(485)
    inputs, targets = rng.integers(0, 485, (2, 32, 256))
    window = inputs, targets, np.ones((32, 256), bool), np.zeros((256, recurrent.HIDDEN), np.float32)
    network.gradients(*window)
    tracemalloc.start()
    try:
        network.gradients(*window)
        assert tracemalloc.get_traced_memory()[1] < 4_000_000
    finally:
        tracemalloc.stop()


def test_word_frequencies_equal_a_count_in_memory(spark, docs):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for i, t, *_ in ROWS}
    learned = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    n, scale = sum(learned.values()), sum(learned.values()) + 0.1 * (len(learned) + 1)
    for r in language_model.score_likelihood(docs, F.col("doc_id") % 3 != 0).collect():
        base = sum(np.log10((learned[w] + 0.1) / scale) for w in tokens[r.id])
        assert (r.train_tokens, r.n_known) == (n, sum(learned[w] > 0 for w in tokens[r.id])) and r.base_score == pytest.approx(base)


def test_languages(spark):
    sentence = {"en": "the cat and the dog with this house of the", "de": "der hund und die katze mit dem haus von der"}
    known = spark.createDataFrame([(i, sentence[x], x) for i in range(20) for x in sentence] + [(99, None, None)], "doc_id int, text string, lang string")
    page = lambda x, text: f'<html lang="{x}"><script>var the = 1;</script><p>{text}</p></html>'
    pages = [(i, f"https://site{i % 2}.example.{x}/a", page(x, sentence[x])) for i in range(10) for x in [["en", "de"][i % 2]]]
    pages += [(20, "https://site1.example.de/b", page("de", "")), (21, None, None), (22, "no address", "")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    found = {r.id: r for r in language.identify_languages(table, known).collect()}
    assert len(found) == len(pages) and all(found[i].language == ["en", "de"][i % 2] for i in range(10))
    assert found[20].language == "de" and found[21].language in sentence
    assert language.identify_languages(table.limit(0), known).count() == 0
    assert {r.language for r in language.identify_languages(table, known.limit(0)).collect()} == {None}
