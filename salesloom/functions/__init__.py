"""Column expressions for codes, dates, money and CSV text. All run in the JVM, without Python UDFs."""
