"""Parse XML documents from the credit bureau and the bank statement vendor."""
