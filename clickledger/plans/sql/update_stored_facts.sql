${build_facts}
