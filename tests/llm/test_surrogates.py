"""Which texts personal data is found in, and that people stay the same or different."""

import re

import pytest

from bankpulse.llm import surrogates


@pytest.fixture(scope="module")
def replaced(spark):
    # Made-up personal data.
    texts = {
        "title": "Mr Smith met Mr. Smith",
        "first": "Mr John Smith spoke. Later Mr Smith left. John Smith's car",
        "hyphen": "Mr Jean-Luc Picard",
        "apostrophe": "Mr O'Neil",
        "bare": "then John Smith came",
        "brothers": "Mr John Miller and Mr Jack Miller and Mrs Mary Jones",
        "years": "in 1999 2000 2001",
        "units": "units 100 200 300",
        "phones": "0431 149 436, 415-555-0101, +49 30 1234567",
        "long": "word " * 50_000 + "Mr Smith",
    }
    rows = [(k, t, "kept", "kept", "kept") for k, t in texts.items()] + [("again", texts["title"], "kept", "kept", "kept")]
    docs = spark.createDataFrame(rows, "name string, text string, digest string, row string, found string")
    out = surrogates.replace_entities(docs, "key")
    assert out.columns == [*docs.columns, "n_replaced"]
    rows = out.collect()
    assert len(rows) == len(texts) + 1 and all((r["digest"], r["row"], r["found"]) == ("kept",) * 3 for r in rows)
    return texts, {r["name"]: r["text"] for r in rows}


def test_a_person_stays_one_person(replaced):
    _, out = replaced
    surname = re.fullmatch(r"Mr (\w+) met Mr\. (\w+)", out["title"])
    assert surname[1] == surname[2] != "Smith"
    given = re.fullmatch(rf"Mr (\w+) {surname[1]} spoke\. Later Mr {surname[1]} left\. (\w+) {surname[1]}'s car", out["first"])
    assert given[1] == given[2] != "John"
    assert out["bare"] == f"then {given[1]} {surname[1]} came"
    assert out["long"].endswith(f"word Mr {surname[1]}") and out["again"] == out["title"]
    brothers = re.fullmatch(r"Mr (\w+) (\w+) and Mr (\w+) (\w+) and Mrs (\w+) (\w+)", out["brothers"])
    assert brothers[2] == brothers[4] != brothers[6] and len({brothers[1], brothers[3], brothers[5]}) == 3


def test_whole_names_are_replaced_and_plain_numbers_stay(replaced):
    texts, out = replaced
    assert re.fullmatch(r"Mr \w+ \w+", out["hyphen"]) and re.fullmatch(r"Mr \w+", out["apostrophe"])
    assert not re.search("Jean|Luc|Picard|Neil", out["hyphen"] + out["apostrophe"])
    assert (out["years"], out["units"]) == (texts["years"], texts["units"])
    assert re.fullmatch(r"\d{4} \d{3} \d{3}, \d{3}-\d{3}-\d{4}, \+\d\d \d\d \d{7}", out["phones"])
    assert not set(re.findall(r"\d{3,}", out["phones"])) & {"149", "436", "555", "0101", "1234567"}
