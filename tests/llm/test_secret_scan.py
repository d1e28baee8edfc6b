import random
import re
import string

from tallyhouse.llm.secret_scan import redact_secrets, scan_secrets

# All credentials in this file are made up.
SCHEMA = "doc_id long, text string, secrets int, n_chars long"


def spans(spark, *texts):
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r.secrets for r in scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    return [[(s.kind, s.start, s.end) for s in got[i]] for i in range(len(texts))]


def test_known_forms(spark):
    access = "AKIA" + "A1B2C3D4E5F6"
    assert spans(
        spark, 'é password = "abcdefgh" x', "PassWord=abcdefg", "token: secret: abcdefghij", f"x {access} y",
        access[:-1], "f" * 31, "0" * 32 + "g", f"token={'ab' * 20}", None, "", "ſecret=abcdefgh",
        "api-key 'x'; apikey':abc.def=gh") == [
        [("assign", 2, 22)], [], [], [("access", 2, 18)], [], [], [("hex", 0, 32)],
        [("assign", 0, 46), ("hex", 6, 46)], [], [], [], [("assign", 13, 31)]]


def test_new_strings_behind_sensitive_words(spark):
    rng = random.Random(4)
    random_string = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    prose = "the quick brown fox jumps over the lazy dog and runs along the river bank " * 20
    code = "def connection_handler2(request_context1): return connection_handler2(request_context1)\n" * 5
    found, plain, repeated, named = spans(
        spark, f"{prose} bearer {random_string} {prose}", f"{prose} {random_string} {prose}",
        f"{random_string} {prose[:300]} bearer {random_string}", f"{code} auth connection_handler2 {code}")
    start = len(prose) + 8
    assert found == [("novel", start, start + 32)]
    assert plain == repeated == named == []


BASE = {  # every known form written out once more, to be tried at every place
    "assign": r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{8,}""",
    "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}


def test_known_forms_match_trying_every_place(spark):
    rng = random.Random(11)
    parts = ["password", "Secret", "api_key", "apikey", "TOKEN", "=", " : ", '"', "'", "abcdefgh", "x.y-z/1", "AKIA",
             "A1B2C3D4E5F6", "deadbeef" * 4, "0123456789abcdef", " ", "\n", "é", "short", "ſ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]

    def slow(text):
        for kind, pattern in BASE.items():
            at, form = 0, re.compile(pattern, re.ASCII)
            while at < len(text):
                found = form.match(text, at)
                if found:
                    yield kind, at, found.end()
                at = found.end() if found else at + 1

    for text, got in zip(texts, spans(spark, *texts)):
        assert sorted(s for s in got if s[0] != "novel") == sorted(slow(text)), text


def test_random_small_letters_and_digits_are_found(spark):
    rng = random.Random(12)
    prose = "the quick brown fox jumps over the lazy dog and runs along the river bank " * 3
    for size in (20, 24, 32):
        strings = ["".join(rng.choices(string.ascii_lowercase + string.digits, k=size)) for _ in range(200)]
        got = spans(spark, *(f"{prose} the bearer {s} of it {prose}" for s in strings))
        assert sum(x == [("novel", len(prose) + 12, len(prose) + 12 + size)] for x in got) >= 190


def test_new_strings_anywhere_within_reach(spark):
    rng = random.Random(5)
    mixed = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    letters = "".join(rng.choices(string.ascii_letters, k=40))
    late_digit = letters + "7"
    gap = lambda n: ("is in the file " * 9)[:n - 1] + " "
    cases = [(gap(n), s) for n in (2, 20, 36, 48) for s in (mixed, letters, late_digit)]
    got = spans(spark, *(f"the bearer{g}{s} of it" for g, s in cases), f"the bearer{gap(49)}{mixed} of it")
    assert got == [[("novel", 10 + len(g), 10 + len(g) + len(s))] for g, s in cases] + [[]]


def test_names_of_common_words_are_no_secrets(spark):
    names = ["applicationConfigurationHandler", "default_connection_factory", "wrapper_service_parser",
             "requestMessageLibrary", "manager_parameter_value", "connection_handler_v2", "service/config2024/default",
             "python3/packages/template12"]
    assert spans(spark, *(f"the auth {n} of it" for n in names)) == [[]] * len(names)


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "a password=abcdefgh1 b", 5, 22), (1, "a password=abcdefgh1 b", 5, 22), (None, None, None, None),
            (3, "clean", 7, 5), (4, f"token={'ab' * 20}", None, 46)]
    got = redact_secrets(spark.createDataFrame(rows, SCHEMA), length_col="n_chars")
    assert got.columns == ["doc_id", "text", "secrets", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "a password=[secret] b", 5, 21)] * 2 + [(None, None, None, None), (3, "clean", 7, 5),
                                                     (4, "token=[secret]", None, 14)], key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert scan_secrets(empty).collect() == redact_secrets(empty).collect() == []
