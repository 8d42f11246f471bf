"""Pattern types against a brute-force search of every span, and values behind cues."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from sparkveil.functions import entities as E
from sparkveil.operators import text as T
from sparkveil.plans import text_jobs

DATE = r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}"
NUMBER = r"\d+(\.\d+)?"
SHAPES = {
    "PHONE_NUMBER": r"\+1 \(\d{3}\) \d{3}-\d{4}|\(\d{3}\) \d{3} \d{4}|\d{3}-\d{3}-\d{4}|\+1\d{10}",
    "DATE": DATE, "TIME": r"\d\d:\d\d(:\d\d)?", "URL": r"(?i:https?://)\S*[a-zA-Z0-9/]",
    "MONEY": r"[$€£](\d+|\d{1,3}(,\d{3})+)(\.\d\d)?",
    "BANK_ACCOUNT": r"[A-Z]{2}\d\d[A-Z0-9]{11,30}", "VEHICLE_ID": r"[A-Z0-9]{17}",
    "LOCATION_COORDINATE": r"-?\d{1,3}\.\d\d+, ?-?\d{1,3}\.\d\d+",
    "FILENAME": r"[A-Za-z0-9_.-]+\.(?i:pdf|docx|xlsx|csv|txt|jpg|png)",
    "DOSE": NUMBER + " ?(?i:mg|mcg|g|ml)", "DURATION": r"\d+ (?i:(minute|hour|day|week|month|year)s?)",
    "DATE_INTERVAL": f"({DATE})( to | until | and )({DATE})", "BLOOD_TYPE": r"(A|B|AB|O)[+-]", "STATISTICS": NUMBER + " ?%",
}


def _is_date(s):
    try:
        return bool(dt.datetime.strptime(s, "%Y-%m-%d" if "-" in s else "%d/%m/%Y"))
    except ValueError:
        return False


def _valid(kind, s):
    if kind == "DATE":
        return _is_date(s)
    if kind == "DATE_INTERVAL":
        a, _, b = s.split(" ")
        return _is_date(a) and _is_date(b) and ("-" in a) == ("-" in b)
    if kind == "TIME":
        return all(int(x) < n for x, n in zip(s.split(":"), (24, 60, 60)))
    if kind == "BANK_ACCOUNT":
        return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1
    if kind == "VEHICLE_ID":
        return not set(s) & set("IOQ") and not s.isdigit() and not s.isalpha()
    if kind == "LOCATION_COORDINATE":
        return all(abs(float(x)) <= n for x, n in zip(s.split(","), (90, 180)))
    return True


def _spans(text, types):
    """Each start in turn, the longest valid span first; ends are tried one by one."""
    word, found, at = re.compile("[A-Za-z0-9]"), [], 0
    shapes = [(t.upper(), re.compile(SHAPES[t.upper()], re.ASCII)) for t in sorted(types)]
    while at < len(text):
        best = None
        if not (at and word.match(text[at - 1])):
            for end in range(min(len(text), at + 90), at, -1):
                if end < len(text) and word.match(text[end]):
                    continue
                best = next((t for t, p in shapes if p.fullmatch(text, at, end) and _valid(t, text[at:end])), None)
                if best:
                    found.append((best, text[at:end], at, end))
                    break
        at = end if best else at + 1
    return found


MADE_UP = [
    "Call +1 (386) 555-3855, (386) 555 3855 or 1386-555-3855; \U0001f600 +13865553855.", "On 2024-02-29, not 2023-02-29 or 31/04/2024, 29/02/2000.",
    "24:00 23:59:60 00:00:00", "HTTPS://a.example/x?y=(1). http:// http://.", "$1,234,5678 US$5 £12.345 €0 $1,000.50", "2024-13-01/02/2024",
    "GB82WEST12345698765432 GB83WEST12345698765432 1HGCM82633A004352 11111111111111111", "90.00,180.00 90.01,10.00 -5.25, -179.999 1.2,3.4",
    "a.csv.TXT, b.pdfx -_.png ../c.jpg", "3.6 ml 298MG 5 g/day 7 mgs 3 months 1 YEAR 2 dayss 19.1 % 5%x 74,5 % AB+ A-6 xO- O-",
    "2024-09-03 to 2024-01-05, 01/02/2024 and 2024-02-01, 01/02/2024 until 02/02/2024", "", " ", None,
]


@pytest.mark.parametrize("types", [E.CONTACT_TYPES, E.ASSET_TYPES, E.CLINICAL_TYPES], ids=["contact", "asset", "clinical"])
def test_pattern_types_match_brute_force(spark, sf0001, types):
    tables = [spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).select("text") for t in ("notes", "reports")]
    texts = MADE_UP + [r.text for t in tables for r in t.limit(60).collect()]
    got = T.find_spans(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text", types).collect()
    want = [(i, *s) for i, t in enumerate(texts) if t and t.strip() for s in _spans(t, types)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_values_behind_cues(spark):
    text = ("Passport no. X7479644, XPASSPORT NO. X7479644. Lives at 262 Thufü Avenue, ZIP 83951-9788. Lives at 30 Zathezai Streetcar, "
            "zip 11325. Since May 1954, every Friday; in may 1954. ICD J45.123, member number 1234, company id co-1x company id EIN-55")
    got = T.detect_documents(spark.createDataFrame([(1, text), (2, None)], "id long, text string"), "id", "text").collect()
    assert all(text[r.start_index:r.end_index] == r.value for r in got)
    assert sorted((r.entity, r.value) for r in got) == [
        ("DAY", "Friday"), ("LOCATION_ADDRESS", "262 Thufü Avenue, ZIP 83951-9788"), ("LOCATION_ADDRESS_STREET", "262 Thufü Avenue"),
        ("LOCATION_ZIP", "11325"), ("LOCATION_ZIP", "83951-9788"), ("MEDICAL_CODE", "J45"), ("MONTH", "May"),
        ("ORGANIZATION_ID", "EIN-55"), ("PASSPORT_NUMBER", "X7479644"), ("YEAR", "1954")]


def test_wrong_check_digits_stay_in_the_text(spark):
    df = spark.createDataFrame([(1, "GB83WEST12345698765432 and GB82WEST12345698765432")], "id long, text string")
    opts = T.DeidOptions(types=("bank_account",))
    assert T.deidentify_text(df, "id", "text", opts).first().processed_text == "GB83WEST12345698765432 and [BANK_ACCOUNT]"


def test_reports_have_every_type(spark, sf001):
    jobs = (text_jobs.detect_asset_identifiers, text_jobs.detect_clinical_measures, text_jobs.detect_identity_documents)
    found = {r.entity for job in jobs for r in job(spark, sf001).select("entity").distinct().collect()}
    assert found == {t.upper() for t in (*E.ASSET_TYPES, *E.CLINICAL_TYPES, *E.DOCUMENT_CUES)}
