'(\d{1,3}(?:\.\d{1,3}){3})[\s\v]-[\s\v](-|[\p{L}\p{Nd}_]+)[\s\v]'
    || '\[([^\]]+)\][\s\v]"([^"]+)"[\s\v]\d+[\s\v]\d+'
