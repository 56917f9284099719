"""Tasks access storage with the session's endpoints and credentials, or the job is rejected.

All hosts, accounts, keys and tokens are dummy test values. No storage service is contacted.
"""

import pickle

import pytest

from gridhaul.cli import main
from tests.support import to_sorted_tuples

S3_SETTINGS = {
    "fs.s3a.endpoint": "http://objects.example.org:9000",
    "fs.s3a.endpoint.region": "eu-west-1",
    "fs.s3a.path.style.access": "true",
    "fs.s3a.access.key": "made-up-key",
    "fs.s3a.secret.key": "made-up-secret",
}
AZURE_HOST = "grid.dfs.core.windows.net"
AZURE_FOLDER = f"abfss://logs@{AZURE_HOST}/2024"


@pytest.fixture
def session_with(spark):
    def create_session(settings: dict[str, str]):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


def test_cli_reports_unsupported_storage_scheme(spark, tmp_path, capsys):
    assert (
        main(["import", "logs", "ftp://files.example.org/logs", str(tmp_path)], spark)
        == 1
    )
    assert "cannot lie on ftp://" in capsys.readouterr().err
