SELECT path, length FROM landed_files WHERE file_state = 'corrupt'
