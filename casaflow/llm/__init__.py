"""Jobs that turn documents, web pages and dialogues into language-model training data."""
