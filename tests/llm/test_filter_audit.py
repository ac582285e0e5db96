"""The audit of filters against running the filters in every order."""

import random
from itertools import permutations

from bankpulse.llm import filter_audit


def plain_audit(rows, labels):
    marks = {d: (any(q == 1 for i, q, _ in labels if i == d), any(t == 1 for i, _, t in labels if i == d)) for d, _, _ in labels if d is not None}

    def failed(doc_id, text):
        words = text.split()
        return {
            name
            for name, fails in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                "D": any(c in "#$%&*|" for c in text),
                "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
            }.items()
            if fails
        }

    docs = [(lang or "", failed(i, text or ""), *marks.get(i, (False, False))) for i, text, lang in rows]
    out, sums = [], {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left, gone = [d for d in docs if d[0] == part], []
            for step, name in enumerate(order, 1):
                here = [d for d in left if name in d[1]]
                redundant, unique = sum(name in d[1] for d in gone), sum(d[0] == part and d[1] == {name} for d in docs)
                left, gone = [d for d in left if name not in d[1]], gone + here
                sums[part, name] = sums.get((part, name), 0) + len(here)
                out.append((part, "".join(order), step, len(left), len(here), redundant, unique, sum(d[2] for d in here), sum(d[3] for d in here)))
    return sorted((*row, sums[row[0], row[1][row[2] - 1]]) for row in out)


def test_every_step_of_every_order(spark):
    pick = random.Random(5)  # made-up texts that fail different filters
    texts = [" ".join(pick.choice("abcdefgh") + (str(pick.randrange(900)) if k % 3 else "") for _ in range(pick.choice([20, 130]))) for k in range(25)]
    texts = [t.upper() if k % 4 == 0 else t + " 5%" * (k % 5 == 0) for k, t in enumerate(texts)] + ["", None, "   ", "x " * 20_000]
    rows = [(k, pick.choice(texts), pick.choice(["en", "de", None, ""])) for k in range(150)]
    rows += [(None, texts[0], "en"), (None, texts[0], "en"), (3, *rows[3][1:]), (3, *rows[3][1:])]
    labels = [(k, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for k in range(100)] + [(5, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lang string, part string, digest string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit.audit_filters(docs, marks).collect())) == plain_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0


def test_paths_through_the_lattice_add_up_to_all_orders():
    edges = filter_audit.lattice_edges(5)
    assert len(edges) == 80 and all(sum(paths for _, bit, paths in edges if bit == 1 << i) == 120 for i in range(5))
