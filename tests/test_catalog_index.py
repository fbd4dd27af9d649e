"""Tests for reading a single annotation file in byte ranges. All inputs, valid or malformed, are synthetic."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hearthset.plans.catalog import catalog_images, index_catalog_file
from hearthset.sources import large_json
from hearthset.sources.catalog_index import read_catalog_file
from hearthset.sources.large_json import UnreadableFileError, read_fragments
from tests.brute_force import build_catalog_index_rows, parse_json_as
from tests.support import assert_same_rows, append_table_file, collect_rows

ADVERSARIAL_STRINGS = [
    '"}], "images": [{"id": 666}',
    "\\",
    "\\" * 601 + '"',
    "[[[{",
    "é😀,",
    "",
]
CATALOG = {
    "categories": [
        *({"id": 1, "name": name} for name in ("tv", "TV", "tv", None)),
        *({"id": 2, "name": name} for name in ("😀", "￿", ADVERSARIAL_STRINGS[0])),
        {"id": None, "name": "nameless"},
    ],
    'a "key", with [marks]': "text, " * 9,
    "info": {"images": [{"id": 667}, {"id": 668}], "notes": ADVERSARIAL_STRINGS},
    "annotations": [
        *[
            {
                "id": 5,
                "image_id": 3,
                "category_id": 1,
                "bbox": [1, 2.5, 3e2, 4],
                "outline": [[1, 2], [3]],
            }
        ]
        * 2,
        {"image_id": 3, "category_id": 2, "bbox": "1,2,3,4"},
        None,
        {"image_id": 4, "category_id": None, "bbox": [1, 2, 3]},
        {"image_id": None, "category_id": 1},
        {"image_id": 2**50, "category_id": 99},
    ],
    "empty": [],
    "images": [
        *(
            {"file_name": name, "id": i, "width": 640, "height": 1.5}
            for i, name in enumerate(ADVERSARIAL_STRINGS)
        ),
        *(None, 7, "x", [{"id": 669}], {"id": "8"}, {}, {"id": 3}, {"id": 2**50}),
    ],
}
LAYOUTS = {
    "compact": json.dumps(CATALOG, separators=(",", ":"), ensure_ascii=False),
    "indented": "﻿\r\n"
    + json.dumps(CATALOG, indent=2, sort_keys=True).replace(
        '"images"', '"\\u0069mages"'
    )
    + "\n",
    "repeated key": '{"images": [{"id": 670}, {"id": 671}], ' + json.dumps(CATALOG)[1:],
}


def write_text_file(directory, text, filename="catalog.json"):
    Path(directory, filename).write_bytes(text.encode())
    return f"{directory}/{filename}"


@pytest.mark.parametrize(
    ("layout", "range_bytes"),
    [("compact", 1), ("indented", 37), ("repeated key", 11), ("repeated key", None)],
)
def test_index_is_independent_of_layout_and_range_size(
    spark, tmp_path, out, layout, range_bytes
):
    images_df = index_catalog_file(
        spark,
        write_text_file(tmp_path, LAYOUTS[layout]),
        output_dir=out,
        range_bytes=range_bytes,
    )
    assert_same_rows(images_df, build_catalog_index_rows(CATALOG))
    expected_annotations = [(pos, 5, 3, 1, [1, 2.5, 300, 4]) for pos in (0, 1)] + [
        (2, None, 3, 2, None),
        (4, None, 4, None, None),
    ]
    expected_annotations += [(5, None, None, 1, None), (6, None, 2**50, 99, None)]
    assert_same_rows(
        spark.read.parquet(f"{out}/catalog_index/annotations"), expected_annotations
    )
    expected_categories = [
        (pos, entry["id"], entry["name"])
        for pos, entry in enumerate(CATALOG["categories"][:-1])
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/catalog_index/categories"), expected_categories
    )


def test_parallel_read_matches_single_task_read(spark, tmp_path, inbox):
    images = [
        {"id": n // 2, "file_name": ADVERSARIAL_STRINGS[n % 2], "width": n}
        for n in range(30_000)
    ]
    annotations = [{"image_id": n % 3 and n, "category_id": 1} for n in range(30_000)]
    catalog = {
        "images": images,
        "annotations": annotations,
        "categories": [{"id": 1, "name": "tv"}],
    }
    path = write_text_file(tmp_path, json.dumps(catalog))
    sizes_df = read_fragments(spark, path).selectExpr(
        "spark_partition_id() AS task", "length(body) AS n"
    )
    partition_sizes = [
        size for _, size in collect_rows(sizes_df.groupBy("task").sum("n"))
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism and max(
        partition_sizes
    ) < 1.1 * min(partition_sizes)
    append_table_file(inbox, "catalog_files", [(1, path, json.dumps(catalog))])
    index_rows = collect_rows(index_catalog_file(spark, path))
    assert_same_rows(
        catalog_images(spark, inbox).drop("file_id"), [row[:-2] for row in index_rows]
    )
    assert_same_rows(index_rows, build_catalog_index_rows(catalog))


def test_file_is_accepted_iff_it_is_a_single_json_object(spark, tmp_path):
    def is_accepted(index):
        try:
            return bool(
                read_catalog_file(
                    spark,
                    write_text_file(tmp_path, texts[index], f"{index}.json"),
                    1 + index % 3,
                )
            )
        except UnreadableFileError:
            return False

    texts = [
        "",
        " ",
        "[1,2]",
        '{"a":[,1]}',
        '{"a":[1,]}',
        '{"a":[1,,2]}',
        '{"a":1,}',
        '{,"a":1}',
        '{"a":[1,2}]',
    ]
    texts += [
        '{"a":1},{"b":2}',
        '{"a":1,"b":2} x',
        '{"a":{"b":1,2}}',
        '{"a":[1,NaN]}',
        '{"a":[1,2]"b":[3,4]}',
        "{ }",
    ]
    valid_json = '{"a":{"b":"\\\\","c":[]},"images":[{"id":1},"\\",",[2,3]],"d":4}'
    rng = random.Random(0)
    texts += [
        valid_json[:pos] + rng.choice(["", *'",]}[\\1']) + valid_json[pos + 1 :]
        for pos in rng.sample(range(len(valid_json)), 12)
    ]
    with ThreadPoolExecutor(4) as pool:
        results = dict(zip(texts, pool.map(is_accepted, range(len(texts)))))
    assert results == {
        text: parse_json_as(text, dict) is not None and "NaN" not in text
        for text in texts
    }


def test_truncated_file_is_quarantined_and_existing_index_is_preserved(
    spark, tmp_path, out
):
    index_catalog_file(
        spark, write_text_file(tmp_path, '{"images": [{"id": 1}]}'), output_dir=out
    )
    path = write_text_file(tmp_path, LAYOUTS["compact"][:-2])
    with pytest.raises(UnreadableFileError, match="cut off"):
        index_catalog_file(spark, path, output_dir=out)
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine/catalog_file").select("path"), [(path,)]
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/catalog_index/images").select("image_id"), [(1,)]
    )


def test_rejects_oversized_element_caused_by_stray_quotes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_json, "MAX_ELEMENT_BYTES", 1000)
    with pytest.raises(UnreadableFileError, match="more than 1000 bytes"):
        read_fragments(
            spark,
            write_text_file(tmp_path, f'{{"images": [1, "{"2, " * 2000}3"]}}'),
            100,
        )
