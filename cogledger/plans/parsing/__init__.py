"""Jobs that parse pending lines into records, tokens, facts and rejected rows."""
