"""Compare labelled CSV parsing with Python's standard-library CSV reader."""

import pytest

from hustings.job import Settings
from hustings.plans import sentiment
from hustings.session import configured
from hustings.sources.csv_files import read_labeled_csv
from tests import awkward
from tests.plain_readers import parse_csv_records
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, records


def test_reads_records_and_reports_invalid_files(spark, any_dir, tmp_path):
    files = {
        file["file_id"]: parse_csv_records(file["content"])
        for file in records(any_dir, "labeled_files")
    }
    expected = [
        (file_id, *record)
        for file_id, parsed in files.items()
        for record in parsed or []
    ]
    assert_same_rows(
        sentiment.read_labeled_csv(spark, any_dir, Settings(output=str(tmp_path))),
        expected,
    )
    invalid_files_df = (
        spark.read.schema("file_id bigint")
        .json(f"{tmp_path}/unusable_files")
        .select("file_id")
    )
    assert_same_rows(
        invalid_files_df,
        [(file_id,) for file_id, parsed in files.items() if parsed is None],
    )


@pytest.mark.parametrize(
    "piece_bytes, split_bytes", [(1_000, "1m"), (1, "64")], ids=["whole", "split"]
)
def test_parsing_is_consistent_across_split_sizes(
    spark, tmp_path, piece_bytes, split_bytes
):
    contents = {
        "first one.csv": 'clean_text,sentiment\n"a, ""b""\nc",positive\nclean_text,sentiment\n\n back\\ ,\nshort\n',
        "second.csv": "sentiment,id,clean_text\r\nneutral,1,café\r\nnegative,2,long,surplus\r\n",
        "unusable.csv": "text,sentiment\nlost,positive\n",
        "lf_header.csv": "clean_text,sentiment\ngood,positive\r\nplain,neutral\r\n",
        "one_lf_record.csv": "clean_text,sentiment\r\ngood,positive\nplain,neutral\r\n",
        "quoted_crlf.csv": 'clean_text,sentiment\r\n"two\r\nlines",positive\r\n',
        "two_cases.csv": "clean_text,Sentiment,sentiment\ngood,negative,positive\n",
        "marked.csv": '\ufeff\r\n\nsentiment,clean_text\nneutral,"\n"\nneutral,"a\n""\n\nb","\n"\npositive,"open\nend',
        "long.csv": "clean_text,sentiment\n"
        + '"x\n,y\n""z",neutral\n5" nails,positive\n' * 12,
        **{
            f"awkward{index}.csv": content
            for index, content in enumerate(awkward.CSV_FILES[:4])
        },
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "0",
    }
    with configured(
        spark, {**settings, **(CLUSTER_LIKE_CONF if piece_bytes == 1 else {})}
    ):
        labeled_df, invalid_files_df = read_labeled_csv(
            spark, str(tmp_path), piece_bytes=piece_bytes
        )
    expected = [
        record
        for text in contents.values()
        for record in parse_csv_records(text.removeprefix("\ufeff")) or []
    ]
    assert_same_rows(labeled_df.drop("file_id"), expected)
    (invalid_file,) = invalid_files_df.collect()
    assert invalid_file.file_name.endswith(
        "/unusable.csv"
    ) and invalid_file.missing == ["clean_text"]
