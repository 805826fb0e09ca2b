"""Text preparation for training language models, as Spark jobs over a table of documents."""
