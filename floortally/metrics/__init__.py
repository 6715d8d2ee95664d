"""The daily report's ten metric blocks, covering slots, hybrids, tables, carded play, free play and sign-ups."""
