"""Lines, passages and near copies, each against a plain statement of the result."""

import random

import pytest

from haulkit.llm.line_dedup import drop_repeated_lines
from haulkit.llm.long_repeats import drop_long_repeats
from haulkit.llm.phrase_index import drop_contaminated, find_items
from haulkit.llm.shingle_join import drop_near_duplicates, near_duplicates
from tests.llm import plain

ODD = [(None, "a b c d e f"), (None, None), (9001, ""), (9002, " \n\t"), (9003, "É é È " * 30), (9004, "x " * 3000)]


def ordered(rows):
    return sorted(rows, key=str)


def edited(seed, groups=60):
    """Invented texts with copies that differ by a few words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(900)]
    rows = []
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 12, 20, 30, 60, 200]))]
        for _ in range(rng.choice([1, 2, 4])):
            text = base[:]
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(text)))
    return [*rows, *ODD, rows[3], (3, rows[5][1])]


def passages(seed):
    """Invented texts that share passages, among them ones that repeat a few words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(200)]
    shared = [[rng.choice(words) for _ in range(rng.choice([50, 51, 70, 200]))] for _ in range(12)]
    shared += [["x"] * 90, ["a", "b"] * 60, ["a", "b", "c"] * 40]
    rows = []
    for i in range(90):
        text = []
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            text += [rng.choice(words) for _ in range(rng.randrange(40))] + part[rng.randrange(6):len(part) - rng.randrange(6)]
        rows.append((i * 7 % 90, " ".join(text)))
    return [*rows, *ODD, rows[3], (3, rows[5][1])]


def test_lines(docs_of):
    common = "  This line stands in many documents\t"
    rows = [(i, f"own {i}\n{common if i % 2 else common.upper()}\nshort\n\nshort") for i in range(6)] + ODD + [(2, "own 2"), (5, common)]
    got = drop_repeated_lines(docs_of(rows)).select("doc_id", "n_lines", "n_dropped", "text")
    assert ordered(map(tuple, got.collect())) == ordered(plain.without_common_lines(rows))


@pytest.mark.parametrize("window", [5, 50])
def test_passages(docs_of, window):
    rows = passages(1)
    got = drop_long_repeats(docs_of(rows), window).select("doc_id", "n_words", "n_removed", "text")
    assert ordered(map(tuple, got.collect())) == ordered(plain.without_repeats(rows, window))


@pytest.mark.parametrize("width,num,den", [(3, 90, 100), (5, 4, 5)])
def test_near_copies(docs_of, width, num, den):
    rows = edited(2)
    got = near_duplicates(docs_of(rows), width, (num, den)).select("doc_id", "n_shingles", "component_id")
    assert ordered(map(tuple, got.collect())) == ordered(plain.groups(rows, width, num, den))


def test_one_document_of_each_group_stays(docs_of):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(4, text), (2, text + " end"), (2, text + " end"), (7, text.upper()), (8, "other"), (None, None), (9, "")]
    left = drop_near_duplicates(docs_of(rows)).collect()
    assert ordered(r.doc_id for r in left) == ordered([2, 8, None, 9])


def test_benchmark_phrases(docs_of, spark):
    rng = random.Random(3)
    items = [(i, " ".join(f"t{rng.randrange(50)}" for _ in range(rng.choice([1, 4, 13, 30])))) for i in range(20)]
    items += [(50, None), (51, "..."), (None, "T1, t2"), items[2]]
    rows = [(i, " ".join(rng.choice([f"u{rng.randrange(99)}, T{rng.randrange(50)}", rng.choice(items)[1] or ""]) for _ in range(9))) for i in range(60)]
    rows += [*ODD, rows[1]]
    found = find_items(docs_of(rows), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()]
    assert ordered(got) == ordered(plain.overlaps(rows, items))


def test_rare_terms_at_a_distance_are_near_matches(docs_of, spark):
    items = spark.createDataFrame([(1, "zebra met a quokka")], "item_id long, text string")
    docs = docs_of([(1, "zebra met a quokka"), (2, "zebra met one quokka"), (3, "a a a a met one met"), (4, "quokka zebra")])
    found = {r.doc_id: (r["items"], r["near_items"]) for r in find_items(docs, items).collect()}
    assert found == {1: (["1"], []), 2: ([], ["1"]), 3: ([], []), 4: ([], [])}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3, 4]


def test_altered_passages_are_near_matches(docs_of, spark):
    items = spark.createDataFrame([(1, "zebra met a quokka"), (2, "the lemur saw unheard otters"), (3, "yak and yak")], "item_id long, text string")
    docs = docs_of([(1, "zebra met a very old quokka"), (2, "zebra a quokka"), (3, "the lemur saw some otters"), (4, "met a quokka by a zebra"),
                    (5, "one yak"), (6, "met a " * 9)])  # the last makes zebra and quokka the rarest terms
    found = {r.doc_id: (r.n_hit, r["items"], r["near_items"]) for r in find_items(docs, items).collect()}
    assert found == {1: (0, [], ["1"]), 2: (0, [], ["1"]), 3: (0, [], ["2"]), 4: (0, [], []), 5: (0, [], []), 6: (0, [], [])}


def test_empty_tables_and_clashing_columns(docs_of, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    none = docs_of([])
    assert [f(none).count() for f in (drop_repeated_lines, drop_long_repeats, near_duplicates, drop_near_duplicates)] == [0] * 4
    assert find_items(none, items).count() == 0 and find_items(docs_of(ODD), items).count() == len(ODD)
    clash = spark.createDataFrame([(1, "a b", 5, 6, "x", "y")], "doc_id long, text string, n_lines int, N_Words int, row string, hub string")
    for operator in (drop_repeated_lines, drop_long_repeats, drop_near_duplicates):
        row = operator(clash).first()
        assert (row.text, row.row, row.hub) == ("a b", "x", "y")
