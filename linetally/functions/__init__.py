"""Column expressions for tokenization, field extraction, timestamps and subnets. All run natively in the JVM."""
