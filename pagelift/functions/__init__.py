"""Column expressions for JSON text, response envelopes, requests and CSV. All run in the JVM, without Python UDFs."""
