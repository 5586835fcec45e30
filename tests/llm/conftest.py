import os

import pytest


@pytest.fixture(scope="package", autouse=True)
def small_plans(settings):
    """Use few shuffle partitions and disable whole-stage codegen to cut overhead on tiny inputs."""
    with settings(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.codegen.wholeStage": False}
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files.", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]
