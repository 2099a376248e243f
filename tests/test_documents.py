"""Tests for the XML jobs on hand-written documents, and on full tables against a DOM parser.

All names, numbers and malformed documents here are synthetic.
"""

from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from creditloom.plans.documents import statements
from creditloom.streaming.documents import mask_arriving_reports
from tests.support import read_export, rows, write_tables

REPORT = """<?xml version="1.0" encoding="ISO-8859-1"?>
<Reply secret="1">loose text
  <NameSegment><ConsumerName1>Zoë<!-- c --> Test<Note>kept</Note></ConsumerName1><ConsumerName2/>
    <Gender>2</Gender></NameSegment> stray
  <Passport><IDNumber>ZZ-1</IDNumber></Passport>
  <Account kind="a&quot;&#10;b"><IDNumber>A &amp;<![CDATA[ <b> ]]>&#13;é</IDNumber> tail </Account>
  <account/><!-- <Enquiry/> -->
</Reply>"""


def child_elements(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def parse_dom(text):
    try:
        return minidom.parseString(text or "").documentElement
    except ExpatError:
        return None


def write_bureau_reports(data_dir, documents):
    records = [
        {"file_name": name, "xml_text": text} for name, text in documents.items()
    ]
    return write_tables(data_dir, bureau_reports=records)


@pytest.fixture(scope="module")
def valid_reports(odd_db):
    documents = {
        name: parse_dom(text)
        for name, text in odd_db.sql("FROM bureau_reports").fetchall()
    }
    return {
        name: root for name, root in documents.items() if root and name.count("_") >= 2
    }


def test_missing_statement_values_do_not_shift_month_columns(spark, tmp_path):
    document = """<A><X><Account accountNumber="deep"/></X><Account accountNumber=" 01"/>
        <Account accountNumber="2"/><MonthwiseDetails><M income="1"/><N/><M income="NA"/>
        <O income="a&amp;b"/></MonthwiseDetails></A>"""
    texts = [document, document[:-2], "<A/><B/>", None]
    records = [
        {
            "response_id": response_id,
            "request_id": "STATEMENT",
            "part_date": "20200701",
            "xml_text": text,
        }
        for response_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, bank_statements=records * 2)
    flattened_df = statements.statement_flatten(spark, data_dir, tmp_path / "out")
    income_columns = [f"income_{month}" for month in range(5)]
    assert rows(flattened_df, "account_number", *income_columns) == [
        (" 01", "1", None, None, "a&b", None)
    ]
    assert (
        list(read_export(tmp_path / "out" / "statements_csv").columns)
        == flattened_df.columns
    )
    quarantined = rows(
        statements.statement_quarantine(spark, data_dir),
        "response_id",
        "reason",
        "characters",
    )
    assert quarantined == [
        (1, "malformed", len(document) - 2),
        (2, "malformed", 8),
        (3, "empty", 0),
    ]


def test_every_statement_is_flattened_or_quarantined(spark, odd_dir, odd_db):
    responses = odd_db.sql(
        "SELECT response_id, xml_text FROM bank_statements "
        "WHERE request_id = 'STATEMENT' AND part_date >= '20200623'"
    )
    roots = {key: parse_dom(text) for key, text in responses.fetchall()}
    quarantined = rows(statements.statement_quarantine(spark, odd_dir), "response_id")
    flattened = statements.statement_flatten(spark, odd_dir).collect()
    assert [key for (key,) in quarantined] == sorted(
        key for key in roots if not roots[key]
    )
    assert sorted(row.response_id for row in flattened) == sorted(
        key for key in roots if roots[key]
    )

    def get_attribute(elements, index, name):
        text = elements[index].getAttribute(name) if index < len(elements) else ""
        return None if text in statements.MISSING_VALUES else text

    for row in flattened:
        sections = child_elements(roots[row.response_id])
        for tag, columns in statements.SECTION_COLUMNS.items():
            matches = [section for section in sections if section.tagName == tag]
            assert all(
                row[column] == get_attribute(matches, 0, name)
                for name, column in columns.items()
            )
        months = sum(
            (
                child_elements(section)
                for section in sections
                if section.tagName == "MonthwiseDetails"
            ),
            [],
        )
        for name, column in statements.MONTH_COLUMNS.items():
            assert all(
                row[f"{column}_{i}"] == get_attribute(months, i, name) for i in range(6)
            )
