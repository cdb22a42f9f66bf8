"""Tests for reading, validating and restoring CSV files. The malformed lines are synthetic."""

from stopline.jobs.ingest import ingest_csv, validate_csv
from stopline.schemas import VIOLATION_CSV_LINES
from stopline.sources.csv_drops import HEADER, read_csv_files, restore_csv_files
from tests.rows import NOON, collect_multiset, make_df, collect_tuples, write_rows

TIME = "2025-01-15 12:00:00.0"
# CSV line -> expected (status, parsed location, parsed severity).
LINES = {
    f"R1,{TIME},A,Speeding,Car,3": ("ok", "A", 3),
    f'R2,{TIME},"B, ""north"" \\",Speeding,Car,-1': ("ok", 'B, "north" \\', -1),
    f'"R3","{TIME}","","Speeding","Car","+4"': ("ok", None, 4),
    f"R4,{TIME}, C ,Speeding,Car,": ("ok", " C ", None),
    f"R5,{TIME},D,Speeding": ("too_few_fields", "D", None),
    f"R6,{TIME},E,Speeding,Car,2,": ("too_many_fields", "E", 2),
    f"R7,{TIME},F,Speeding,Car,3.0": ("bad_severity", "F", None),
    f"R8,{TIME},G,Speeding,Car,2147483648": ("bad_severity", "G", None),
    f"R9,{TIME},H,Speeding,Car,\u0663": ("bad_severity", "H", None),
    f"R10,{TIME},I,Speeding,Car,1{',' * 21_000}": ("too_many_fields", "I", 1),
    f'R11,{TIME},"J",Speeding,Car,5{"," * 21_000}': ("too_many_fields", "J", 5),
    "": ("blank", None, None),
    HEADER: ("header", "Location", None),
}


def make_archived_lines(*texts: str, file_name: str = "drop.csv") -> list[dict]:
    return [
        {
            "line_id": line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate((HEADER, *texts), 1)
    ]


def test_ingest_keeps_parseable_fields_of_malformed_lines(spark, tmp_path):
    (tmp_path / "drop.csv").write_text("\n".join((HEADER, *LINES)))
    cleaned_df = ingest_csv(spark, f"{tmp_path}/drop.csv", f"{tmp_path}/cleaned")
    assert collect_multiset(cleaned_df, "ts", "location", "severity") == {
        (NOON, location, severity or 0): 1
        for text, (_, location, severity) in LINES.items()
        if "Speeding" in text
    }


def test_validation_assigns_status_and_quarantines_invalid_lines(spark, tmp_path):
    lines_path = write_rows(
        tmp_path / "lines.parquet", make_archived_lines(*LINES), VIOLATION_CSV_LINES
    )
    validated_df = validate_csv(spark, lines_path, f"{tmp_path}/bad").orderBy("line_id")
    assert collect_tuples(validated_df, "status", "location", "severity") == list(
        LINES.values()
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/bad"), "file_name", "line_text", "status"
    ) == {
        ("drop.csv", text, status): 1
        for text, (status, *_) in LINES.items()
        if status != "ok"
    }


def test_restore_preserves_file_name_and_line_order(spark, tmp_path):
    restore_csv_files(
        make_df(spark, make_archived_lines(*LINES)[::-1], VIOLATION_CSV_LINES),
        f"{tmp_path}/drops",
    )
    (restored_file,) = tmp_path.glob("drops/file_name=drop.csv/*/part-*")
    assert restored_file.read_text().splitlines() == [HEADER, *LINES]


def test_restore_splits_large_file_without_losing_lines(spark, tmp_path):
    lines_df = make_df(
        spark,
        make_archived_lines(*(f"R{number}" for number in range(10))),
        VIOLATION_CSV_LINES,
    )
    restore_csv_files(lines_df, f"{tmp_path}/drops", lines_per_piece=4)
    assert len(list(tmp_path.rglob("part-*"))) == 3
    ids = collect_multiset(read_csv_files(spark, f"{tmp_path}/drops"), "violation_id")
    assert ids == {(f"R{number}",): 1 for number in range(10)}
