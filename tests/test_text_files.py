"""Tests for reading and writing the text formats. All malformed lines are synthetic."""

import gzip
import json

import pytest

from tastegrid import cli
from tastegrid.functions.numbers import format_six_decimals
from tastegrid.plans import ingest
from tastegrid.sources import csv_files
from tastegrid.sources.lines import NUMBERED_LINES_SCHEMA, read_lines
from tests.support import (
    assert_same_rows,
    configured,
    get_published_path,
    collect_rows,
    create_df,
    read_part_lines,
)


def make_numbered_lines_df(spark, lines):
    return create_df(
        spark, ((10 * i, line) for i, line in enumerate(lines)), NUMBERED_LINES_SCHEMA
    )


def test_rating_lines_are_accepted_or_tagged_with_first_rejection_reason(spark):
    cases = [
        ("user,product,rating\r", "header"),
        ("user,product,rating", "header"),
        ("USER,PRODUCT,RATING", "bad_user_id"),
        ("1,2,3.5,999,extra\r", (1, 2, 3.5)),
        (" +007 ,\t-2\t, .5 ", (7, -2, 0.5)),
        ("9223372036854775807,-9223372036854775808,3e0", (2**63 - 1, -(2**63), 3.0)),
        (f"{'0' * 30}1,2,4.", (1, 2, 4.0)),
        ("", "too_few_fields"),
        ("1;2;3", "too_few_fields"),
        ("9223372036854775808,2,3", "bad_user_id"),
        ('"1",x,y', "bad_user_id"),
        ("١,2,3", "bad_user_id"),
        ("1,12.0,3", "bad_product_id"),
        *(
            (f"1,2,{text}", "bad_rating")
            for text in ("", "NaN", "inf", "3.5f", "1e999", "3\r\r")
        ),
    ]
    validated_rows = sorted(
        collect_rows(
            csv_files.validate_ratings(
                make_numbered_lines_df(spark, [case[0] for case in cases])
            )
        )
    )
    actual = [row[2:5] if row[5] == "accepted" else row[5] for row in validated_rows]
    assert actual == [expected for _, expected in cases]


def test_product_names_are_preserved_verbatim(spark):
    lines = [
        "id,name\r",
        "5,Lamp \r",
        '6,"Tent, large"\r',
        "7,\r",
        "8\r",
        "x,Cup\r",
        "id,name\r",
    ]
    expected = [(10, 5, "Lamp "), (20, 6, '"Tent'), (30, 7, "")]
    assert_same_rows(
        csv_files.parse_catalog(make_numbered_lines_df(spark, lines)), expected
    )


def test_rejected_matrix_lines_do_not_shift_row_numbers(spark):
    invalid_fields = ["n/a", "nan", "", "1e999", "1-", "1 2", ".", "1e"]
    malformed_lines = ["", "1", "1,2,3", *(f"1,{field}" for field in invalid_fields)]
    matrix = csv_files.parse_matrix(
        make_numbered_lines_df(
            spark, ["0.0,4\r", *malformed_lines, "0,-0", " .5\t,3e0"]
        )
    )
    assert (matrix.n_users, matrix.n_products) == (3, 2)
    assert_same_rows(matrix.nonzero_cells(), [(1, 2, 4.0), (14, 1, 0.5), (14, 2, 3.0)])


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    lines = [f"{(i * 7919) % 1000},größe\r,{i}\r" if i % 9 else "" for i in range(900)]
    (tmp_path / "a.csv").write_bytes("\n".join(lines[:200]).encode())
    (tmp_path / "b.csv").write_bytes("\n".join([*lines[200:800], ""]).encode())
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert sorted(collect_rows(read_lines(spark, str(tmp_path)))) == list(
            enumerate(lines, 1)
        )


def test_negative_zero_is_formatted_without_sign(spark):
    scores_df = create_df(
        spark, zip([-1e-9, -0.0, -0.25, 1234.5678915001]), "score double"
    )
    formatted = [
        text for (text,) in collect_rows(scores_df.select(format_six_decimals("score")))
    ]
    assert formatted == ["0.000000", "0.000000", "-0.250000", "1234.567892"]


def test_strict_mode_raises_after_quarantining_rejected_lines(spark, tmp_path):
    (tmp_path / "rating_lines.csv").write_text("u,p,r\n1,2,3\noops\nu,p,r\n")
    with pytest.raises(csv_files.MalformedInputError, match="too_few_fields"):
        ingest.ratings_csv_rejects(
            spark, str(tmp_path), str(tmp_path / "out"), strict=True
        )
    output_dir = get_published_path(spark, tmp_path / "out")
    assert read_part_lines(output_dir / "counts") == [
        "header\t2",
        "accepted\t1",
        "rejected\t1",
    ]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert collect_rows(quarantine_df) == [(3, "oops", "too_few_fields")]


def test_matrix_command_overwrites_output_and_factorize_reads_it(
    spark, tmp_path, capsys
):
    ratings_path, matrix_dir, report_dir = (
        tmp_path / name for name in ("ratings.csv", "matrix", "report")
    )
    for text in ("1,1,1\n", "7,30,1\n7,10,3\n2,10,4\nbroken\n2,20,1e-5\n7,30,5\n"):
        ratings_path.write_text(text)
        cli.main(["matrix", str(ratings_path), str(matrix_dir)])
    assert capsys.readouterr().out.endswith(
        f"users\t2\nproducts\t3\n{get_published_path(spark, matrix_dir)}\n"
    )
    assert read_part_lines(get_published_path(spark, matrix_dir)) == [
        "5.0,3.0,0.0",
        "0.0,4.0,1.0E-5",
    ]

    cli.main(["factorize", str(matrix_dir), str(report_dir)])
    first_line, _ = read_part_lines(
        get_published_path(spark, report_dir) / "recommendations"
    )
    assert first_line.startswith(
        "The product predicted for user_id 1: for product_id 3: "
    )

    cli.main(
        [
            "factorize",
            str(matrix_dir),
            str(report_dir),
            "--rank",
            "1",
            "--iterations",
            "2",
        ]
    )
    error_lines = read_part_lines(get_published_path(spark, report_dir) / "errors")
    assert [line.split("\t")[0] for line in error_lines] == ["1", "2", "mean"]
    assert float(error_lines[1].split("\t")[1]) > 1
    assert capsys.readouterr().out.splitlines()[-4:-1] == error_lines


def test_recommend_command_prints_recommendations_for_selected_user(
    spark, tmp_path, capsys
):
    rows = [
        (user, product, product / 20) for user in range(1, 9) for product in range(100)
    ]
    ratings_path, catalog_path, output_dir = (
        tmp_path / name for name in ("ratings.csv", "catalog.csv", "out")
    )
    ratings_path.write_text(
        "\n".join(["u,p,r", *(",".join(map(str, row)) for row in rows)])
    )
    catalog_path.write_text(
        "id,name\n99,Old\n99,Kettle \n98,Whisk\n96,Whisk\n95,Ladle\n"
    )
    cli.main(["recommend", str(ratings_path), str(catalog_path), str(output_dir)])
    assert (
        "User 3: ['Kettle ', 'Whisk', None, 'Whisk', 'Ladle']"
        in capsys.readouterr().out
    )
    assert (
        len(read_part_lines(get_published_path(spark, output_dir) / "recommendations"))
        == 8
    )
    k_values = [
        line.split("\t")[0]
        for line in read_part_lines(
            get_published_path(spark, output_dir) / "error_curve"
        )
    ]
    assert k_values == [str(k) for k in range(10, 201, 10)]

    cli.main(
        [
            "recommend",
            str(ratings_path),
            str(catalog_path),
            str(output_dir),
            "--n",
            "2",
            "--k",
            "15",
        ]
    )
    *error_curve_lines, recommendation_line, _ = capsys.readouterr().out.splitlines()
    assert recommendation_line == "User 3: ['Kettle ', 'Whisk']"
    assert [line.split("\t")[0] for line in error_curve_lines] == ["10", "15"]


def test_recommend_command_requires_both_input_files():
    with pytest.raises(SystemExit):
        cli.main(["recommend", "ratings.csv", "out"])


def test_run_command_passes_parameters_and_publishes(spark, data_dir, tmp_path):
    cli.main(["run", "als_unrated_top_n", data_dir, str(tmp_path), "--set", "n=2"])
    result_df = spark.read.parquet(str(get_published_path(spark, tmp_path / "result")))
    assert_same_rows(result_df.select("rank").distinct(), [(1,), (2,)])
