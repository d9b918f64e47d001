"""Input directories used to compare each operator with a brute-force reference implementation."""

import pytest

from tests.llm.corpora import make_edge_case_documents, write_documents
from tests.support import sample_dir


@pytest.fixture(scope="session", params=["odd", "empty", "sf0.01"])
def corpus_dir(request, tmp_path_factory):
    if request.param.startswith("sf"):
        return sample_dir(request.param)
    rows = make_edge_case_documents() if request.param == "odd" else []
    return write_documents(tmp_path_factory.mktemp(request.param), rows)
