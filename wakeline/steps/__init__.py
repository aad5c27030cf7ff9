"""Individual job steps that run standalone on full tables, for tracing how a value is derived."""
