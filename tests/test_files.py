"""CSV and XML files read from disk; all contents are made up."""

from __future__ import annotations

import csv
import os
import random

import pytest

from qamatch.sources import csv_files, xml_files


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, ("400", "0"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_of_a_file_cut_anywhere(spark, tmp_out, small_splits, end):
    draw = random.Random(4)
    pieces = ["a", '"', ",", "\n", "\r\n", "é", " ", "\\", "NA", '""', "x" * 50]
    rows = [[str(i), "".join(draw.choices(pieces, k=draw.randint(0, 12)))] for i in range(200)]
    # A field longer than several splits, with quotes and line breaks all over.
    rows[50][1] = '",\n' * 700
    path = os.path.join(tmp_out, "file.csv")
    with open(path, "w", encoding="latin-1", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([["Id", "Text"], *rows])
    assert spark.read.text(path).rdd.getNumPartitions() > 5
    header, records = csv_files.csv_records(spark, path)
    assert header == ["Id", "Text"]
    assert sorted((row.fields for row in records.collect()), key=lambda fields: int(fields[0])) == rows


def test_types_of_any_file(spark, tmp_out):
    path = os.path.join(tmp_out, "file.csv")
    with open(path, "w", encoding="latin-1") as file:
        file.write("n,x,big,none,when,text\n1,1.5,99999999999999999999,NA,2019-01-02 03:04:05,\n-2,NA,1,NA,soon,null\nNA,2,1,NA,NA,NA\n")
    table = csv_files.load_any_file(spark, path, date_column="when")
    assert [kind for _, kind in table.dtypes] == ["bigint", "double", "double", "string", "timestamp_ntz", "string"]
    assert [row.text for row in table.orderBy("n").collect()] == [None, "null", ""]
    profile = {row.column_name: (row.n_rows, row.n_filled, row.n_distinct) for row in csv_files.column_profile(table, "t").collect()}
    assert profile == {"n": (3, 2, 2), "x": (3, 2, 2), "big": (3, 3, 2), "none": (3, 0, 0), "when": (3, 1, 1), "text": (3, 2, 2)}


def test_empty_file_is_an_error(spark, tmp_out):
    path = os.path.join(tmp_out, "empty.csv")
    open(path, "w").close()
    with pytest.raises(ValueError, match="no header"):
        csv_files.csv_records(spark, path)


def test_xml_dump_of_unknown_attributes(spark, tmp_out):
    path = os.path.join(tmp_out, "users.xml")
    with open(path, "w", encoding="utf-8") as file:
        file.write('<?xml version="1.0"?>\n<users>\n<row Id="1"\n  Name=" A &amp;&#10;é "/><row Name="" Age="null"></row>\n<row Id="01" id2="x"/></users>')
    store = os.path.join(tmp_out, "users")
    rows = {tuple(row) for row in xml_files.load_xml_dump(spark, path, store).select("Id", "Name", "Age", "id2").collect()}
    assert rows == {("1", " A &\né ", None, None), (None, "", "null", None), ("01", None, None, "x")}
    assert xml_files.load_xml_dump(spark, path, store).count() == 6


def test_xml_dump_read_by_several_tasks(spark, tmp_out, small_splits):
    # A long value and references at places where the file is cut.
    values = ["", " a ", 'x="1" <b> & \n\t', "é\U0001F600", "y" * 1500, "<row Id='0'/>"]
    signs = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\n": "&#10;", "\t": "&#9;"}
    rows = [(str(i), values[i % len(values)]) for i in range(300)]
    path = os.path.join(tmp_out, "posts.xml")
    with open(path, "w", encoding="utf-8") as file:
        lines = (f'<row Id="{i}"\n  Text="{"".join(signs.get(sign, sign) for sign in text)}"/>\n' for i, text in rows)
        file.writelines(['<?xml version="1.0"?>\n<rows>\n', *lines, "</rows>\n"])
    records = xml_files.xml_records(spark, path)
    assert records.rdd.getNumPartitions() > 5
    assert sorted(map(tuple, records.collect())) == sorted(rows)


@pytest.mark.parametrize("other", ['<!-- <row Id="3"/> -->', '<note><![CDATA[<row Id="3"/>]]></note>'])
def test_xml_rows_in_comments_are_no_records(spark, tmp_out, other):
    path = os.path.join(tmp_out, "posts.xml")
    with open(path, "w", encoding="utf-8") as file:
        file.write(f'<rows>\n<row Id="1"/>\n{other}\n<row Id="2"/>\n</rows>')
    assert sorted(row.Id for row in xml_files.xml_records(spark, path).collect()) == ["1", "2"]
