import re
from collections.abc import Iterator

import pytest
from pyspark.cloudpickle import CloudPickler


@pytest.fixture(scope="package", autouse=True)
def self_contained_tasks() -> Iterator[None]:
    """Fail if a task references library code outside `forumlake.llm`.

    The library is not installed on executors, and only `forumlake.llm` is serialised with tasks.
    """
    original_reducer = CloudPickler.reducer_override

    def validate_and_reduce(pickler, value):
        assert not re.match(
            r"forumlake\.(?!llm)", str(getattr(value, "__module__", ""))
        ), f"A task uses {value}"
        return original_reducer(pickler, value)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CloudPickler, "reducer_override", validate_and_reduce)
        yield
