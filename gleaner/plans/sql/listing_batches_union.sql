{union}
