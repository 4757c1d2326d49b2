"""Reports on words, phrases, sales and past exports."""
