"""Long-term agent memory: extract facts about users from transcripts, store them and inject them into prompts."""
