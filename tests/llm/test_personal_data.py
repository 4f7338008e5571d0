"""Personal data against plain regular expressions. All values are made up."""

import random
import re
import time

from courtline.llm.personal_data import find_personal_data, redact_personal_data

PARTS = ["a", "b@", "@c", "c.", "1", "22", "300", ".", "-", " ", "+", "+1", "(", "é", "😀", "_", "%",
         "4111111111111111", "4111 1111 1111 1111", "a@b.co", "1.2.3.4", "+1 (555) 123-4567"]


def _digits(value):
    return [int(c) for c in value if c.isdigit()]


def _card(value):
    digits = _digits(value)[::-1]
    doubled = [2 * d - 9 * (d > 4) for d in digits[1::2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", _card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(_digits(v)) <= 15),
}


def test_rules_match_plain_expressions(make, odd_texts):
    draw = random.Random(6)
    texts = odd_texts + ["".join(draw.choice(PARTS) for _ in range(40)) for _ in range(500)]
    texts += ["1 " * 20_000, "a" * 50_000 + "@b.c", "1." * 20_000]
    rows = find_personal_data(make(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s)[:3] for s in row.spans if s.kind != "id"] == [
            (kind, m.start(), m.end()) for kind, (pattern, valid) in RULES.items()
            for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(m[0])]


def test_patterns_learn_new_identifiers(make):
    texts = [f"please call my number +1 555 000 {i:04} today" for i in range(20)]
    texts += ["call my number 555-7788 today", "the invoice total 99123-1 is due"]
    texts += ["call my number 555-7788 today", None]
    frame = redact_personal_data(make(texts))
    assert frame.columns == make(texts).columns
    rows = {r.doc_id: r.text for r in frame.collect()}
    assert len(rows) == len(texts)
    assert rows[0] == "please call my number <PHONE> today"
    assert rows[20] == rows[22] == "call my number <ID> today"
    assert rows[21] == texts[21] and rows[23] is None


def test_patterns_discover_mostly_unknown_identifiers(make):
    texts = [f"reach me at +1 555 000 {i:04} soon" for i in range(40)]
    texts += [f"reach me at 555 123 {i:04} soon" for i in range(60)]
    # an order number is a phone number now and then
    texts += [f"see order number 7700{i:04} there" for i in range(300)]
    texts += [f"see order number +1 555 222 {i:04} there" for i in range(8)]
    rows = {r.doc_id: r.text for r in redact_personal_data(make(texts)).collect()}
    assert {rows[i] for i in range(40, 100)} == {"reach me at <ID> soon"}
    assert all(rows[i] == texts[i] for i in range(100, 400))
    assert {rows[i] for i in range(400, 408)} == {"see order number <PHONE> there"}


def test_time_grows_with_the_matches(make):
    def seconds(count):
        text = " ".join(f"é{i}@example.com id {i}-000" for i in range(count))
        start = time.monotonic()
        found = redact_personal_data(make([text])).first().text
        assert found.count("<EMAIL>") == count
        return time.monotonic() - start

    seconds(100)  # the first run compiles the plan
    assert seconds(100_000) < 60


def test_overlapping_spans_and_empty_table(make):
    text = "x 1.2.3.4@host.example.com y +4111 1111 1111 1111 z"
    assert [r.text for r in redact_personal_data(make([text])).collect()] == ["x <EMAIL> y +<CARD> z"]
    assert redact_personal_data(make([])).count() == 0
