"""The whole job on a worked example whose results were computed by hand. All rows are made up."""

from datetime import date

import pytest

from casetally import cli
from casetally.plans import end_to_end
from casetally.rules import PanelRules
from tests.support import read_csv_lines, rows, write_files

NARROW_HEADER = "Province/State,Country/Region,x2,Confirmed,Deaths,Recovered"
WIDE_HEADER = (
    "x0,x1,Province_State,Country_Region,x4,x5,x6,Confirmed,Deaths,Recovered,x10,x11"
)
US = "Province_State,Country_Region,x2,x3,x4,Confirmed,Deaths,Recovered,x8"

INPUT_FILES = {
    "global/01-22-2020.csv": [
        NARROW_HEADER,
        "Hubei,Mainland China,a,100,4,10",
        "Hubei,Mainland China,a,100,4,10",
        "Hong Kong,Hong Kong,a,2,,",
        "Macau,Macau,a,1,,",
        "Washington,US,a,1,,",
        ",Japan,a,2,,",
        "Ontario,Canada,a,1,0,0",
    ],
    "global/03-21-2020.csv": [
        NARROW_HEADER + ",x6,x7",
        "Hubei,China,a,150.0,9,60,,",
        ",China,a,999,9,9,,",
        ",India,a,30,1,2,,",
        '"North County, WA",US,a,20,2,0,,',
        ",US,a,5,0,0,,",
    ],
    "global/03-22-2020.csv": [
        WIDE_HEADER,
        "1,North,Washington,US,,,,15,1,0,,",
        "2,South,Washington,US,,,,15,1,0,,",
        ",,,US,,,,777,7,7,,",
        ",,Hubei,China,,,,145,9,70,,",
        ",,,India,,,,40,2,3,,",
    ],
    "global/04-11-2020.csv": [WIDE_HEADER, "1,North,Washington,US,,,,50,4,0,,"],
    "global/06-10-2020.csv": [
        WIDE_HEADER + ",x12,x13",
        ",,Delhi,India,,,,60,3,20,,,,",
        ",,Unknown,India,,,,7,0,0,,,,",
        ",,Hong Kong,China,,,,12,1,8,,,,",
        ",,Atlantis,China,,,,3,0,1,,,,",
        "1,North,Washington,US,,,,888,8,8,,,,",
    ],
    "us/04-12-2020.csv": [
        US,
        "Washington,US,a,,,55,5,,",
        "Washington,US,b,,,55,5,,",
        "Guam,US,a,,,3,0,1,",
    ],
    "us/02-23-2021.csv": [US, "Washington,US,a,,,90,8,6,"],
    "demographics.csv": [
        "Country,State,Population,Urban Population %,Rural Population %,HDI,GDP-PPP in Billions$",
        "China,All,9000,60,40,0.75,900",
        "China,Hong Kong,700,100,0,0.95,40",
        "China,Hubei,6000,60,40,0.75,100",
        "China,Macau,100,100,0,0.9,8",
        "India,Delhi,2000,90,10,0.7,",
        "India,Goa,150,70,30,0.75,4",
        "US,Washington,800,80,20,0.95,60",
    ],
}

EXPECTED_EXPORT = [
    "Country_Region,Province_State,Date,Confirmed,Deaths,Recovered,"
    "Confirmed_Cummulative,Deaths_Cummulative,Recovered_Cummulative",
    "China,Atlantis,2020-06-10,3,0,1,3,0,1",
    "China,Hong Kong,2020-01-22,2,0,0,2,0,0",
    "China,Hong Kong,2020-06-10,10,1,8,12,1,8",
    "China,Hubei,2020-01-22,100,4,10,100,4,10",
    "China,Hubei,2020-03-21,50,5,50,150,9,60",
    "China,Hubei,2020-03-22,-5,0,10,145,9,70",
    "China,Macau,2020-01-22,1,0,0,1,0,0",
    "India,All,2020-03-21,30,1,2,30,1,2",
    "India,All,2020-03-22,10,1,1,40,2,3",
    "India,Delhi,2020-06-10,60,3,20,60,3,20",
    "India,Unknown,2020-06-10,7,0,0,7,0,0",
    "US,All,2020-01-22,1,0,0,1,0,0",
    "US,All,2020-03-21,24,2,0,25,2,0",
    "US,Guam,2020-04-12,3,0,1,3,0,1",
    "US,Washington,2020-03-22,30,2,0,30,2,0",
    "US,Washington,2020-04-11,20,2,0,50,4,0",
    "US,Washington,2020-04-12,5,1,0,55,5,0",
    "US,Washington,2021-02-23,35,3,6,90,8,6",
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    folder = write_files(tmp_path_factory.mktemp("worked example"), INPUT_FILES)
    return [str(folder / name) for name in ("global", "us", "demographics.csv")]


@pytest.fixture(scope="module")
def output(spark, inputs, tmp_path_factory):
    """Return the output folder of a CLI run that overwrote an earlier run for a different country."""
    folder = tmp_path_factory.mktemp("results")
    previous_run_df = end_to_end.run(
        spark, *inputs, str(folder), PanelRules(countries=("Canada",))
    )
    assert rows(previous_run_df, "country", "state", "confirmed") == [
        ("Canada", "Ontario", 1)
    ]
    global_folder, us_folder, demographics_path = inputs
    feed_args = ["--global-folder", global_folder, "--us-folder", us_folder]
    cli.main(
        [
            "run",
            *feed_args,
            "--demographics",
            demographics_path,
            "--output",
            str(folder),
        ]
    )
    return folder


def read_report_table(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / "report" / name))


def test_export_is_sorted_and_uses_published_headers(output):
    assert read_csv_lines(output / "summary_csv") == EXPECTED_EXPORT


def test_state_profile_omits_national_rows_and_excluded_states(spark, output):
    assert rows(read_report_table(spark, output, "state_profile")) == [
        ("Atlantis", None, 3, 0, 1, None, None, None, None),
        ("Delhi", "India", 60, 3, 20, 2000, 90, 10, 0.7),
        ("Hong Kong", "China", 12, 1, 8, 700, 100, 0, 0.95),
        ("Hubei", "China", 145, 9, 70, 6000, 60, 40, 0.75),
        ("Macau", "China", 1, 0, 0, 100, 100, 0, 0.9),
        ("Washington", "US", 90, 8, 6, 800, 80, 20, 0.95),
    ]


def test_trend_drops_known_bad_points_and_keeps_double_counted_cases(spark, output):
    cases_df = read_report_table(spark, output, "trend").filter("measure = 'confirmed'")
    assert rows(cases_df, "country", "report_date", "value") == [
        ("China", date(2020, 1, 22), 103),
        ("China", date(2020, 3, 21), 50),
        ("China", date(2020, 3, 22), -5),
        ("China", date(2020, 6, 10), 13),
        ("India", date(2020, 3, 21), 30),
        ("India", date(2020, 3, 22), 10),
        ("US", date(2020, 1, 22), 1),
        ("US", date(2020, 3, 21), 24),
        ("US", date(2020, 3, 22), 30),
        ("US", date(2020, 4, 11), 20),
        ("US", date(2020, 4, 12), 5),
    ]


def test_histogram_bins_differences_between_consecutive_state_rows(spark, output):
    cases_df = read_report_table(spark, output, "histogram").filter(
        "variable = 'confirmed'"
    )
    assert cases_df.count() == 50
    assert rows(cases_df.filter("frequency > 0"), "bin", "frequency") == [
        (0, 1),
        (17, 1),
        (36, 1),
        (42, 1),
        (49, 1),
    ]


def test_correlation_matrix_is_single_labelled_file_matching_heatmap(spark, output):
    folder = output / "report" / "correlation_matrix"
    assert len(list(folder.glob("part-*"))) == 1
    header, *matrix_rows = (line.split(",") for line in read_csv_lines(folder))
    labels = [
        "Confirmed",
        "Deaths",
        "Recovered",
        "Population",
        "Urban Population %",
        "Rural Population %",
        "HDI",
    ]
    assert header == ["", *labels]
    assert [row[0] for row in matrix_rows] == labels
    coefficients = [
        float(matrix_rows[0][2]),
        float(matrix_rows[0][4]),
        float(matrix_rows[4][6]),
    ]
    assert coefficients == pytest.approx([0.965608, 0.852922, -1], abs=1e-6)
    heatmap = {
        (x, y): r for x, y, r in read_report_table(spark, output, "heatmap").collect()
    }
    assert len(heatmap) == 49
    assert heatmap["deaths", "confirmed"] == float(matrix_rows[0][2])


def test_strict_run_reports_invalid_files_and_publishes_nothing_until_fixed(
    spark, output, tmp_path
):
    def run_strict():
        feed_args = [
            "--global-folder",
            str(tmp_path / "global"),
            "--us-folder",
            str(tmp_path / "us"),
        ]
        demographics_path = str(tmp_path / "demographics.csv")
        cli.main(
            [
                "run",
                *feed_args,
                "--demographics",
                demographics_path,
                "--output",
                str(output),
                "--strict",
            ]
        )

    def list_output_files():
        return [
            sorted((output / name).rglob("*"))
            for name in ("panel", "summary", "summary_csv", "report")
        ]

    files_before = list_output_files()
    write_files(
        tmp_path,
        INPUT_FILES
        | {
            "us/05-01-2020.csv": [US, "Ohio,US,a,,,pending"],
            "us/05-02-2020.csv": ["Unknown"],
        },
    )
    with pytest.raises(
        SystemExit,
        match="(?s)'05-01-2020.csv' in the us feed: bad_lines.*05-02-2020.*bad_layout",
    ):
        run_strict()
    assert list_output_files() == files_before
    write_files(tmp_path, {"us/05-01-2020.csv": [US], "us/05-02-2020.csv": [US]})
    run_strict()
    assert read_csv_lines(output / "summary_csv") == EXPECTED_EXPORT
