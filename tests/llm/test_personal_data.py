import re

from ergflow.llm.personal_data import KINDS, find_personal_data, trained_field

# Made-up personal data on reserved domains and networks.
TEXTS = [
    "write a.b%c@x.example.com@y or é@é a@b a@b.c-d.e", "at 192.0.2.1.7.8.9.10 and 300.1.1.1 or 0192.0.2.255", "4111 1111 1111 1111, 4111111111111112; 4-1",
    "+44 (020) 7946 0958! +1 23 +", "日本 +1 (555) 010-9999 語", "", None, "plain text without any", "x@" * 2000, "9" * 5000, "a@b.com%foo@x.org",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_patterns_match_plain_search_and_masking_removes_them(spark):
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id bigint, text string, spans int")
    field = trained_field()
    got = {r.doc_id: [(KINDS[s["rank"]], s.start, s.end) for s in r.spans if not s.learned] for r in find_personal_data(docs, field).collect()}
    assert got == {
        k: [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, t or "") if valid(kind, m[0])] for k, t in enumerate(TEXTS)
    }
    masked = {r.doc_id: r.text for r in find_personal_data(docs, field, mask=True).collect()}
    assert masked[4] == "日本 [phone] 語" and masked[6] is None and masked[7] == TEXTS[7]
    assert find_personal_data(docs.limit(0), field).count() == 0


def test_random_field_finds_variants_and_leaves_plain_text(spark):
    rows = [(1, "Please call (555) 010-4321 before noon."), (2, "It was sold for 25 in 1998, they said."), (3, "Version 2.0 of the License")]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(KINDS[s["rank"]], rows[0][1][s.start : s.end]) for s in found[1]] == [("phone", "(555) 010-4321")]
    assert not found[2] and not found[3]
