import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tillstar.llm.byte_bpe import ByteBpe
from tillstar.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
