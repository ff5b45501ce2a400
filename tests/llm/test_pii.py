"""Personal data: base spans against the plain patterns, redaction, and what the trees learn.

All addresses and numbers are made up for the tests.
"""

import hashlib
import random
import re

from ledgerloom.llm import pii
from ledgerloom.storage import stage_table
from tests.llm.odd_rows import documents, empty_documents, fewer_cores, in_many_parts, odd_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _base(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((kind, m.start(), m.end()))
    return found


TEXTS = [
    None,
    "",
    "mail a.b+c@mail5.example.com, x@y.z_w@q.r @a.b a@b a@b. 🙂 é@x.yz a@b.c@d.e",
    "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.255 1.2.3 10.0.0.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 0000000000000 1  2",
    "+1 (521) 555-2373 den +49 30 1234567 +1 2 +12345678901234567890 +1((((( +1-2-3-4-5-6-7-8-9",
    "x" * 30_000 + "@" + "9" * 20_000 + " " + "a.b" * 5_000,
]


def test_base_spans_equal_the_plain_patterns(spark):
    rng = random.Random(4)
    noise = ["".join(rng.choice("01259.-+@ a(é") for _ in range(300)) for _ in range(60)]
    texts = TEXTS + noise
    found = {r.doc_id: r for r in pii.find(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want, r = _base(text), found[i]
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, *_ in want) for kind in PLAIN)
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(r.spans.split(","))


def test_redaction_leaves_other_text_alone(spark):
    texts = ["no data", None, "é 🙂 a@b.cd, call +1 (521) 555-2373 now", "a@b.cd", "ip 10.0.0.1 +1.2.3.4.5.6.7.8.9"]
    found = {r.doc_id: r.text for r in pii.redact(documents(spark, texts)).collect()}
    assert found == {0: "no data", 1: None, 2: "é 🙂 [EMAIL], call [PHONE] now", 3: "[EMAIL]", 4: "ip [IP] [PHONE]"}


def test_trees_add_what_looks_like_confirmed_data(spark):
    """Numbers next to contact words are real in these texts, bare ones are not."""
    rng = random.Random(1)
    phone = lambda n: "+" + "".join(rng.choice("123456789") for _ in range(n))
    texts = [f"please call my phone {phone(11)} today" for _ in range(400)] + [f"sum of parts {phone(20)} in total" for _ in range(400)]
    texts += ["please call my phone 555.010.9999 today"]
    found = {r.doc_id: r for r in pii.find(documents(spark, texts)).collect()}
    assert found[800].spans == "number:21:33"
    assert not any(found[i].spans for i in range(400, 800))


def test_trees_learn_from_rare_valid_matches_among_many_bare_numbers(spark):
    """One source of number tables must not crowd out the examples of all others."""
    rng = random.Random(2)
    phone = lambda n: "+" + "".join(rng.choice("123456789") for _ in range(n))
    texts = [f"please call my phone {phone(11)} today" for _ in range(300)]
    texts += [" ".join(str(rng.randint(10, 99_999)) + ";" for _ in range(200)) for _ in range(400)]
    texts += ["please call my phone 555.010.9999 today"]
    found = {r.doc_id: r.spans for r in pii.find(documents(spark, texts)).collect()}
    assert found[700] == "number:21:33"
    assert not any(found[i] for i in range(300, 700))


def test_trees_learn_from_every_base_match(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(pii, "stage_table", lambda rows: staged.append(stage_table(rows)) or staged[-1])
    pii.find(documents(spark, [f"a{i}@b.cd or +{10**19 + i}" for i in range(900)]))
    (examples,) = [rows for rows in staged if "label" in rows.columns]
    assert {(r.label, r["count"]) for r in examples.groupBy("label").count().collect()} == {(1.0, 900), (0.0, 1800)}  # a failed phone is a failed card too


def test_few_examples_do_not_switch_the_search_off(spark):
    """Credentials, accounts and places are made up for the test."""
    texts = {
        "secret": "api_key = a8Kd93jf0aLq2m",
        "iban": "pay to DE89 3704 0044 0532 0130 00 soon",
        "ipv6": "host 2001:db8::ff00:42:8329 is down",
        "login": "see ftp://joe:pa55w0rd@files.example.com/x",
        "street": "lives at 12 North Elm Street now",
        "address": "joe (at) example (dot) org",
    }
    plain = ["at 12:30:45 we met", "in 2 Parts of the Road", "http://example.com:80/a@b", "the key is that all went well"]
    found = [r.spans for r in pii.find(documents(spark, [*texts.values(), *plain])).orderBy("doc_id").collect()]
    assert all(kind in spans for kind, spans in zip(texts, found)) and not any(found[len(texts) :])


def test_spans_outlive_a_change_of_cores(spark, scratch):
    docs = in_many_parts(spark, documents(spark, [f"text {i} of a{i}@b.cd" for i in range(60)]), f"{scratch}/docs")
    found, redacted = pii.find(docs), pii.redact(docs)
    with fewer_cores(spark):
        assert found.where("n_email = 1").count() == 60
        assert redacted.where("text LIKE '%[EMAIL]'").count() == 60


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    assert pii.find(odd).count() == odd.count()
    assert pii.redact(odd).columns == odd.columns
    assert pii.redact(odd).exceptAll(odd).count() == 0
    assert pii.find(empty_documents(spark)).count() == 0
    assert pii.redact(empty_documents(spark)).count() == 0
