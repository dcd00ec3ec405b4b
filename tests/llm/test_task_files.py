"""Paths without a scheme must resolve to the cluster's default file system, even on executors."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from stocklens.llm import token_shards, warc
from stocklens.llm.task_files import create_file, open_file
from stocklens.llm.token_shards import TokenShards, write_token_shards
from stocklens.llm.tokens import Tokenizer
from stocklens.session import session_options
from tests.llm.corpus import create_documents_df
from tests.support import create_df

MOUNT_URI = "viewfs://cluster/shared/"


@pytest.fixture
def cluster(spark, tmp_path, monkeypatch):
    """Yield a session that defaults to ViewFS, with task file I/O restricted to ``MOUNT_URI``."""
    storage_dir = tmp_path / "store"
    storage_dir.mkdir()

    def restrict_to_mount(file_op):
        def wrapper(path):
            if not path.startswith(MOUNT_URI):
                raise ValueError(f"{path} would be on the executor's own disk")
            return file_op(f"{storage_dir}/{path.removeprefix(MOUNT_URI)}")

        return wrapper

    for module in (token_shards, warc):
        monkeypatch.setattr(module, "create_file", restrict_to_mount(create_file))
        monkeypatch.setattr(module, "open_file", restrict_to_mount(open_file))
    options = {
        "fs.defaultFS": "viewfs://cluster/",
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.mounttable.cluster.link./shared": storage_dir.as_uri(),
        "fs.viewfs.mounttable.cluster.linkFallback": "file:///",
    }
    with session_options(spark, options):
        yield spark


def test_token_shards_use_default_file_system(cluster):
    tokenizer = Tokenizer(cluster)
    write_token_shards(
        create_documents_df(cluster, ["some text"]), tokenizer, "/shared/shards", "key"
    )
    shards = TokenShards.open(f"{MOUNT_URI}shards")
    (row,) = (
        TokenShards(**{**vars(shards), "folder": "/shared/shards"})
        .sequences(cluster)
        .collect()
    )
    assert tokenizer.decode(row.token_ids) == "some text"


def test_archives_use_default_file_system(cluster):
    pages = create_df(
        cluster,
        "page_id long, url string, html string",
        [(1, "http://a.example/", "<p>a")],
    )
    (archive,) = warc.write_archives(
        pages, "/shared/archives", datetime.now(timezone.utc)
    ).collect()
    paths = [(archive.path,), (archive.path.replace(MOUNT_URI, "/shared/"),)]
    records = warc.read_archives(create_df(cluster, "path string", paths))
    assert [(row.page_id, row.problem) for row in records.collect()] == [(1, None)] * 2
