"""Column expressions for money, dates, text and pseudonymization. All run natively in the JVM."""
