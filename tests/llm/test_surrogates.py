"""Surrogates for personal data. All names, numbers and addresses are made up."""

import re

from tests.llm.conftest import by_id
from tripyard.llm import surrogates
from tripyard.llm.surrogates import GIVEN_NAMES, PATTERNS, _luhn, entities, pseudonymised

KEY = b"test"


def test_types_formats_and_coreference(make_docs):
    rows = [
        (1, "call +1 (244) 555-4688 or Ada.B_9@mail4.example.com, card 4111 1111 1111 1111 at 61.131.143.218."),
        (2, "again +1 244 555 4688 and ada.b_9@mail4.example.com 4111111111111111"),
        (3, "Mrs Ada Brown met Herr Otto Klein. Госпожа Анна Смирнова too"),
        (4, "no data 12.5 1.2.3 a@b +12"), (5, None), (6, ""), (None, "x +1 (244) 555-4688"),
    ]
    got = by_id(pseudonymised(make_docs(rows, ["entities"]), KEY), "text", "entities")
    digits = lambda s: re.sub(r"\D", "", s)
    part = lambda i, k: got[i][0][got[i][1][k].start : got[i][1][k].stop]
    assert [e.kind for e in got[1][1]] == ["phone", "email", "card", "ip"]
    assert digits(part(1, 0)) == digits(part(2, 0)) == digits(part(None, 0)) != "12445554688"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", part(1, 0))
    assert part(1, 1).lower() == part(2, 1) != "ada.b_9@mail4.example.com" and part(1, 1)[0].isupper()
    assert digits(part(1, 2)) == part(2, 2) and _luhn(part(2, 2)) == 0
    assert all(PATTERNS[e.kind].search(got[1][0]) for e in got[1][1])
    first, second, third = (part(3, k).split()[0] for k in range(3))
    assert first in GIVEN_NAMES["f", "latin"] and second in GIVEN_NAMES["m", "latin"] and third in GIVEN_NAMES["f", "cyrillic"]
    assert (got[4][0], got[5][0], got[6][0]) == (rows[3][1], None, "")


def test_collisions_are_resolved(make_docs, monkeypatch):
    plain = surrogates.surrogate
    # A poor surrogate of two digits, so that many entities meet on their first attempt.
    monkeypatch.setattr(surrogates, "surrogate", lambda k, kind, i, n=0: f"10.0.{int(i[-1]) % 2}.{n}" if kind == "ip" else plain(k, kind, i, n))
    rows = [(k, f"host 9.9.9.{k} and 9.9.9.{(k + 1) % 10}") for k in range(10)] + [(50, "10.0.0.1")]
    got = by_id(pseudonymised(make_docs(rows), KEY), "text")
    new = {}
    for k, text in rows:
        for old, made in zip(entities(text), entities(got[k][0])):
            assert new.setdefault(old[3], made[3]) == made[3]
    assert len(set(new.values())) == len(new) == 11 and not set(new) & set(new.values())


def test_short_addresses_never_run_out(make_docs):
    old = [f"{c}@example.com" for c in "abcdefghijklmnopqrstuvwxyz"]
    got = by_id(pseudonymised(make_docs(list(enumerate(old))), KEY), "text")
    new = {text for text, in got.values()}
    assert len(new) == 26 and not new & set(old)


def test_later_attempts_give_longer_surrogates():
    for kind, identity in (("email", "a@example.com"), ("email", "_@example.com"), ("name", "m:li")):
        made = {surrogates.surrogate(KEY, kind, identity, n) for n in range(60)}
        assert len(made) > 45 and max(map(len, made)) > len(identity) + 9


def test_national_phones_short_cards_and_ipv6():
    same = "12125550143"
    for text, kind, identity in [
        ("(212) 555-0143", "phone", same), ("212-555-0143", "phone", same), ("212.555.0143", "phone", same),
        ("1-212-555-0143", "phone", same), ("+1 212 555 0143", "phone", same), ("020 7946 0958", "phone", "02079460958"),
        ("01 23 45 67 89", "phone", "0123456789"), ("(030) 1234567", "phone", "0301234567"),
        ("3782 822463 10005", "card", "378282246310005"), ("378282246310005", "card", "378282246310005"),
        ("2001:DB8:0::1", "ip", "2001:db8::1"), ("fe80::1:2", "ip", "fe80::1:2"),
        ("2001:db8:1:2:3:4:5:6", "ip", "2001:db8:1:2:3:4:5:6"),
    ]:
        assert entities(f"at {text}, now.") == [(3, 3 + len(text), kind, identity)], text
        made = surrogates._as_written(text, kind, surrogates.surrogate(KEY, kind, identity))
        assert made != text and [e[2] for e in entities(f"at {made}, now.")] == [kind], made
        if kind != "ip":
            assert re.sub(r"\d", "0", made) == re.sub(r"\d", "0", text)


def test_similar_clean_numbers_stay():
    for text in (
        "2024-05-12", "01-02-2024", "12:30:45", "212-555-01", "1212-555-0143", "212-555-0143-7", "300 400 5000", "3.212.555.0143",
        "378282246310006", "123456789012345", "std::vector", "Face::Bad", "a::b", "::", "::1", "2:1", "10:20:30:40", "0.123 4567",
    ):
        assert entities(f"at {text}, now.") == [], text


def test_empty_table(make_docs):
    assert pseudonymised(make_docs([]), KEY).count() == 0


def test_names_keep_their_words(make_docs):
    rows = [
        (1, "Mr John Paul Smith came. Smith left, and Paul Smith too. JOHN stayed; Smithson and smith did not."),
        (2, "Mr Smith met Frau Eva von der Heide. Heide knew Mrs Smith-Jones and Dr. Smith."),
        (3, "Smith is a trade here."),
        (4, "Mr J. Smith " + "and so on " * 50_000 + "Smith"),
    ]
    got = {k: v[0] for k, v in by_id(pseudonymised(make_docs(rows + rows[:1]), KEY), "text").items()}
    john, paul, smith = re.match(r"Mr (\S+) (\S+) (\S+) came", got[1]).groups()
    assert got[1] == f"Mr {john} {paul} {smith} came. {smith} left, and {paul} {smith} too. JOHN stayed; Smithson and smith did not."
    eva, heide, double = re.search(r"Frau (\S+) von der (\S+)\. .* Mrs (\S+) and", got[2]).groups()
    assert got[2] == f"Mr {smith} met Frau {eva} von der {heide}. {heide} knew Mrs {double} and Dr. {smith}."
    assert got[3] == rows[2][1] and got[4].endswith(f"so on {smith}") and got[4].split(" ")[2] == smith
    new = [john, paul, smith, eva, heide, double]
    assert len({*new, "John", "Paul", "Smith", "Eva", "Heide", "Smith-Jones"}) == 12
    assert {john, paul} < set(GIVEN_NAMES["m", "latin"]) and eva in GIVEN_NAMES["f", "latin"]


def test_people_of_a_corpus_stay_distinct(make_docs):
    given = [f"{a}{b}" for a in "ABCDE" for b in ("lan", "rik", "mon", "vid")] + GIVEN_NAMES["m", "latin"]
    people = [f"{g} {s}" for k, g in enumerate(given) for s in ("Li", "Wu", f"Ng{'abcdefgh'[k % 8]}")]
    got = by_id(pseudonymised(make_docs([(k, f"Mr {p} is here") for k, p in enumerate(people)]), KEY), "text")
    new = [got[k][0][3:-8] for k in range(len(people))]
    assert len(set(new)) == len(people) and not set(new) & set(people)
    words = {}
    for old, made in zip(people, new):
        for a, b in zip(old.split(" "), made.split(" ")):
            assert words.setdefault(a, b) == b
    assert len(set(words.values())) == len(words)
