"""End-to-end tests of the four jobs on the 1947-2019 champions, against hand-computed counts."""

import pytest

from tests.support import write_text_files, read_outputs, read_output_text
from titlebook.cli import main

CHAMPIONS = {
    "费城勇士队": [1947, 1956],
    "巴尔的摩子弹队": [1948],
    "明尼阿波利斯湖人队": [1949, 1950, 1952, 1953, 1954],
    "罗切斯特皇家队": [1951],
    "塞拉库斯民族队": [1955],
    "波士顿凯尔特人队": [
        1957,
        *range(1959, 1967),
        1968,
        1969,
        1974,
        1976,
        1981,
        1984,
        1986,
        2008,
    ],
    "圣路易斯老鹰队": [1958],
    "费城76人队": [1967, 1983],
    "纽约尼克斯队": [1970, 1973],
    "密尔沃基雄鹿队": [1971],
    "洛杉矶湖人队": [1972, 1980, 1982, 1985, 1987, 1988, 2000, 2001, 2002, 2009, 2010],
    "金州勇士队": [1975, 2015, 2017, 2018],
    "波特兰开拓者队": [1977],
    "华盛顿子弹队": [1978],
    "西雅图超音速队": [1979],
    "底特律活塞队": [1989, 1990, 2004],
    "芝加哥公牛队": [1991, 1992, 1993, 1996, 1997, 1998],
    "休斯顿火箭队": [1994, 1995],
    "圣安东尼奥马刺队": [1999, 2003, 2005, 2007, 2014],
    "迈阿密热火队": [2006, 2012, 2013],
    "达拉斯小牛队": [2011],
    "克里夫兰骑士队": [2016],
    "多伦多猛龙队": [2019],
}

EAST_COUNTS = {
    "克里夫兰骑士队,E": 1,
    "华盛顿奇才队,E": 1,
    "多伦多猛龙队,E": 1,
    "密尔沃基雄鹿队,E": 1,
    "底特律活塞队,E": 3,
    "波士顿凯尔特人队,E": 6,
    "纽约尼克斯队,E": 2,
    "芝加哥公牛队,E": 6,
    "费城76人队,E": 1,
    "迈阿密热火队,E": 3,
}
WEST_COUNTS = {
    "休斯顿火箭队,W": 2,
    "俄克拉荷马城雷霆队,W": 1,
    "圣安东尼奥马刺队,W": 5,
    "波特兰开拓者队,W": 1,
    "洛杉矶湖人队,W": 11,
    "达拉斯独行侠队,W": 1,
    "金州勇士队,W": 4,
}
UNTAGGED_COUNTS = {
    "亚            特兰大老鹰队": 1,
    "华盛顿子弹队": 1,
    "波士顿凯尔特人队": 11,
    "洛杉矶湖人队": 5,
    "萨克拉门托国王队": 1,
    "费城76人队": 2,
    "金州勇士队": 2,
}


def records(counts, template):
    return "".join(template.format(key, titles) for key, titles in counts.items())


EXPECTED_SINCE_NUMBERED = {
    "bucket=0": records(EAST_COUNTS, "{}\t{}\n"),
    "bucket=1": records(WEST_COUNTS, "{}\t{}\n"),
}
NUMBERED = EXPECTED_SINCE_NUMBERED | {"bucket=2": records(UNTAGGED_COUNTS, "{}\t{}\n")}
EXPECTED_SINCE_NAMED = {
    "area=areaEast": records(EAST_COUNTS, "{}  {}\n "),
    "area=areaWest": records(WEST_COUNTS, "{}  {}\n "),
}
NAMED = EXPECTED_SINCE_NAMED | {"area=noArea": records(UNTAGGED_COUNTS, "{}  {}\n ")}


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    # Seasons and champions are real. The other fields are synthetic test data.
    lines = [
        f"{season},6.1-6.9,{champion},4-2,新泽西网队,{'某球员' if season >= 1969 else ''}"
        for champion, seasons in CHAMPIONS.items()
        for season in seasons
    ]
    return write_text_files(
        tmp_path_factory.mktemp("history") / "raw", lines[::2], lines[1::2]
    )


@pytest.fixture(scope="module")
def cleaned(raw, tmp_path_factory):
    folder = tmp_path_factory.mktemp("history") / "cleaned"
    main(["clean", raw, str(folder)])
    return folder


def test_cleaned_lines_have_renamed_teams_and_variable_field_counts(cleaned):
    lines = sorted(read_output_text(cleaned).splitlines())
    assert [line.count(",") + 1 for line in lines] == [5] * 22 + [6] + [7] * 50
    assert lines[1948 - 1947] == "1948,6.1-6.9,华盛顿子弹队,4-2,布鲁克林篮网队"
    assert lines[1978 - 1947] == "1978,6.1-6.9,华盛顿奇才队,4-2,布鲁克林篮网队,某球员,E"


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], NUMBERED),
        (["--named"], NAMED),
        (["--since", "1970"], EXPECTED_SINCE_NUMBERED),
        (["--since", "1970", "--named"], EXPECTED_SINCE_NAMED),
    ],
)
def test_count_command_writes_expected_output(cleaned, tmp_path, options, expected):
    main(["count", str(cleaned), str(tmp_path / "out"), *options])
    assert read_outputs(tmp_path / "out") == expected


def test_run_command_executes_all_jobs(raw, tmp_path):
    main(["run", raw, str(tmp_path / "run")])
    for job, expected in {
        "numbered": NUMBERED,
        "named": NAMED,
        "since": EXPECTED_SINCE_NUMBERED,
    }.items():
        assert read_outputs(tmp_path / "run" / job) == expected
