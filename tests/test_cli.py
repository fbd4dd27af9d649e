from pathlib import Path

import pytest

from hearthset.cli import get_all_jobs, main
from tests.support import assert_same_rows


def test_options_are_passed_to_job(spark, given, tmp_path, out):
    result_path = str(tmp_path / "result")
    main(
        [
            "collect_catalog_sample",
            given.data_dir,
            "--output-dir",
            out,
            "--sample-size",
            "40",
            "--save",
            result_path,
        ]
    )
    assert_same_rows(spark.read.parquet(result_path), given.collect_catalog_sample(40))
    assert Path(out, "metadata/json").is_dir()


def test_word_lists_and_site_urls_are_configurable(spark, odd, capsys):
    main(["interior_url_filter", odd.data_dir, "--words", "promoted", "jpeg"])
    main(
        ["gallery_search_urls", odd.data_dir, "--gallery-search", "http://own.example/"]
    )
    stdout = capsys.readouterr().out
    assert "[promoted, jpeg]" in stdout and "http://own.example/living%20" in stdout


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []
