from conftest_llm import documents, no_documents

__all__ = ["documents", "no_documents"]
