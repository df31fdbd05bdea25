"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, pages or chats;
:mod:`kestrel.llm.queries` applies them to stored tables.  Nothing outside
this subpackage imports it.
"""
