"""Extract files with different headers, and unreadable paths (rows made up for the tests)."""

from __future__ import annotations

import os
import tempfile

import pytest
from bedcast.sources.extract_files import read_extract_files
from bedcast.sources.weather_files import WEATHER_HEADERS, read_weather_files


def _write(path: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_headers_differ_between_files(spark):
    root = tempfile.mkdtemp(prefix="extract-files-")
    a = _write(os.path.join(root, "source_file=year_a.csv"),
               "_id,OCCUPANCY_DATE,SHELTER_NAME,PROGRAM_NAME,OCCUPANCY,CAPACITY\n"
               '1,2017-01-01T00:00:00,"Shelter, A",Prog,10,20\n')
    b = _write(os.path.join(root, "source_file=year_b.csv"),
               "_id,occupancy_date,shelter_name,program_name,occupancy,sector\n"
               "1,01/02/2019,Shelter B,Prog,n/a,Men\n")
    rows = {r["source_file"]: r for r in read_extract_files(spark, [a, b]).collect()}
    assert rows["year_a.csv"]["shelter_name"] == "Shelter, A"
    assert rows["year_a.csv"]["capacity"] == 20 and rows["year_a.csv"]["sector"] is None
    assert rows["year_b.csv"]["occupancy"] is None and rows["year_b.csv"]["sector"] == "Men"
    assert rows["year_b.csv"]["capacity"] is None


def test_missing_paths_are_skipped_unless_strict(spark):
    root = tempfile.mkdtemp(prefix="extract-files-")
    good = _write(os.path.join(root, "source_file=ok.csv"),
                  "_id,OCCUPANCY_DATE,SHELTER_NAME,PROGRAM_NAME\n1,2018-01-01,S,P\n")
    missing = os.path.join(root, "source_file=absent.csv")
    assert read_extract_files(spark, [good, missing]).count() == 1
    with pytest.raises(Exception):
        read_extract_files(spark, [good, missing], strict=True).count()
    with pytest.raises(FileNotFoundError):
        read_extract_files(spark, [missing])


def test_weather_columns_are_found_by_name(spark, tmp_path):
    values = {h: "1" for h in WEATHER_HEADERS} | {"Temp (°C)": "-7.5", "Rel Hum (%)": "80"}
    for file, names in {"a b.csv": list(values), "c.csv": list(values)[::-1], "lacking.csv": ["Year", "Month"]}.items():
        _write(str(tmp_path / "2021" / file), ",".join(names) + "\n" + ",".join(values[n] for n in names) + "\n")
    rows = read_weather_files(spark, str(tmp_path)).collect()
    assert [(r["temp_c"], r["rel_humidity"]) for r in rows] == [("-7.5", 80)] * 2
